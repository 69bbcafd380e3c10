"""Text preparation for LLM training: filtering, deduplication, decontamination, formatting and tokenization.

Unless documented otherwise, an operator takes *documents*: a DataFrame with an integer ``doc_id`` column and a
``text`` column. All operators handle edge cases the same way:

- Each input row produces one output row, and empty input produces empty output.
- Null text is treated as an empty string. Text is never truncated on read.
- A document is keyed by its id and text together. Rows that match on both count as one document, and each
  gets that document's result. A null id is a valid id and sorts last.
- Extra columns are never read. Operators that pass them through overwrite any that share an output column's name.
"""
