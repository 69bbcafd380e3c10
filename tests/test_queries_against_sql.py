"""Compare queries with their DuckDB SQL equivalents, and check every query's schema on empty tables."""

import sys
from pathlib import Path

import pytest

from crawlframe.queries.catalog import QUERIES
from tests.support import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}

EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("query_columns.txt").read_text().splitlines()
)

# Reports with no SQL equivalent that return a fixed number of rows regardless of input.
EXPECTED_ROW_COUNTS = {"topic_diagnostics": 6, "fit_topics": 20}


@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_STATEMENTS.items() if statement]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_COLUMNS[name]
    if SQL_STATEMENTS[name]:
        assert_same_rows(result, run_sql(empty_dir, SQL_STATEMENTS[name]))
    else:
        assert len(result.collect()) == EXPECTED_ROW_COUNTS.get(name, 0)
