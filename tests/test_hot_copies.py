"""Data skew tests: tasks stay balanced when a third of the rows in a single-partition input are identical."""

import pytest
from pyspark.sql.functions import (
    array,
    greatest,
    input_file_name,
    lit,
    spark_partition_id,
)

from crawlframe.operators import records
from crawlframe.operators.features import with_hashed_features
from crawlframe.operators.topics import Corpus
from crawlframe.sources.archives import open_archive
from crawlframe.sources.datasets import write_tier

ROWS = 90_000
TASKS = 16


@pytest.fixture
def keys(spark):
    return spark.range(0, ROWS, 1, 1).select(
        greatest("id", lit(ROWS // 3)).cast("string").alias("key")
    )


@pytest.fixture
def offsets(keys):
    pointer_exprs = [
        "key AS warc_filename",
        "0L AS warc_record_offset",
        "1L AS warc_record_length",
    ]
    return keys.selectExpr("'edu' AS tld", *pointer_exprs)


def assert_complete_and_balanced(df, task_col) -> None:
    row_counts = [
        count
        for _, count in df.select(task_col.alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(row_counts) == ROWS
    assert max(row_counts) < 2.5 * ROWS / TASKS


@pytest.mark.parametrize(
    "long_list", [0, records.LONG_LIST_POINTERS], ids=["in ranges", "in turn"]
)
def test_fetch_records_balances_partitions(
    spark, offsets, tmp_path, monkeypatch, long_list
):
    monkeypatch.setattr(records, "LONG_LIST_POINTERS", long_list)
    fetched_df = records.fetch_records(
        offsets, open_archive(spark, str(tmp_path)), TASKS
    )
    assert_complete_and_balanced(fetched_df, spark_partition_id())


def test_write_tier_balances_output_files(spark, offsets, tmp_path):
    write_tier(offsets, str(tmp_path), TASKS)
    assert_complete_and_balanced(spark.read.parquet(str(tmp_path)), input_file_name())


def test_topic_training_and_inference_balance_partitions(keys):
    features_df = with_hashed_features(keys.select(array("key").alias("tokens")))
    corpus = Corpus(features_df, TASKS)
    assert_complete_and_balanced(corpus.training_vectors, spark_partition_id())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("crawlframe.operators.topics._INFERRED_PER_TASK", ROWS // TASKS)
        assert_complete_and_balanced(
            corpus.fit(2, 1).mixtures(features_df), spark_partition_id()
        )
