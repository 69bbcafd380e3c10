"""Predefined queries over a data directory. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

``sf_dir`` contains the tables defined by ``inputs.Tables``. Queries that run a job write its output to a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. Where a result can be expressed
in SQL, a ``*_SQL`` constant next to the query holds the DuckDB equivalent, and the tests compare the two.
"""
