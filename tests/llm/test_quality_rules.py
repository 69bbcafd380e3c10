"""Test quality metrics against a Python reference, and per-host boilerplate removal."""

from collections import Counter

from crawlframe.llm.quality_rules import apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    WORD,
    assert_rows_equal,
    documents,
    generate_text,
    load_sample_documents,
)

SCHEMA = "doc_id bigint, text string, source string"


def compute_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_quality_metrics_match_reference(spark, sample_dir):
    borderline_text = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n \nx\n \nx \n#*<>",
        generate_text(3, 49),
        generate_text(3, 50),
        borderline_text,
    ]
    rows = (
        load_sample_documents(sample_dir, 400)
        + EDGE_CASE_DOCUMENTS
        + list(enumerate(texts, 2000))
    )
    actual = apply_quality_rules(
        documents(spark, [(*row, None) for row in rows], SCHEMA)
    )
    assert [dtype for _, dtype in actual.dtypes[:8]] == ["bigint"] * 6 + ["boolean"] * 2
    actual = actual.collect()
    assert_rows_equal(
        (row[:7] for row in actual), (compute_quality_metrics(*row) for row in rows)
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert sum(row.kept for row in actual) >= 0.99 * sum(
        not row.base_failed for row in actual
    )


def test_removes_boilerplate_lines_per_host(spark):
    def make_footer(page_number: int) -> str:
        return (
            f"PAGE {page_number} Of Our Site{'!' * (page_number % 3)}"
            if page_number % 2
            else f"page {page_number}, of our site"
        )

    infrequent_line = generate_text(50, 6)
    rows = [
        (
            n,
            f"{generate_text(n, 60)}\n\n{make_footer(n)}"
            + f"\n{infrequent_line}" * (n < 10),
            "big",
        )
        for n in range(40)
    ]
    footers = [f"Page{n} of{'.' * n} our{',' * n} site" for n in range(9)]
    rows += [rows[0], (40, "\n".join([generate_text(40, 20), *footers]), "big")]
    rows += [
        (
            41,
            f"{generate_text(41, 60)}\n{make_footer(41)}\n{make_footer(41)}\n{make_footer(41)}",
            "other",
        )
    ]
    rows += [(n, f"{generate_text(n, 60)}\nmenu", None) for n in range(42, 45)]

    actual = apply_quality_rules(documents(spark, rows, SCHEMA)).collect()
    by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(rows)
    assert all(
        by_id[n].text == f"{generate_text(n, 60)}\n" + f"\n{infrequent_line}" * (n < 10)
        for n in range(40)
    )
    assert (by_id[0].n_removed_lines, by_id[0].n_kept_words) == (1, 66)
    assert by_id[41].n_removed_lines == 0
    assert all(by_id[n].text == generate_text(n, 60) for n in range(42, 45))
    assert [(row.doc_id, row.base_failed) for row in actual if not row.kept] == [
        (40, False)
    ]
