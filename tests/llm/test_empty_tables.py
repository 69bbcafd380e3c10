"""Test that queries return no rows for empty input tables."""

import pytest

from crawlframe.llm import queries
from tests.support import create_df


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty corpus")
    for table_name, schema in queries.TABLE_SCHEMAS.items():
        create_df(spark, [], schema).write.parquet(f"{corpus_dir}/{table_name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_passages,
        queries.byte_bpe_digests,
        queries.benchmark_leaks,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.deduplicated_lines,
        queries.simhash_components,
        queries.repeated_byte_digests,
        queries.secret_spans,
    ],
)
def test_empty_documents_table_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_empty_conversations_table_returns_no_rows(spark, empty_corpus):
    assert (
        queries.chat_digests(
            queries.read_table(spark, empty_corpus, "conversations")
        ).collect()
        == []
    )
