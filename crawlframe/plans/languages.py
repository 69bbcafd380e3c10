"""Jobs that train a language detector on labelled pages, and apply it to pages that word lists don't cover."""

from pyspark.sql import SparkSession

from crawlframe.operators.language_model import (
    LanguageModel,
    filter_labelled_pages,
    train_language_model,
)
from crawlframe.sources.datasets import (
    CURATED_PARTITION_COLUMNS,
    read_curated,
    write_dataset,
)


def train_languages(spark: SparkSession, curated: str, out: str) -> None:
    """Train a language detector on the labelled pages of a curated dataset, and save it to ``out``."""
    train_language_model(filter_labelled_pages(read_curated(spark, curated))).save(
        spark, out
    )


def relabel_languages(
    spark: SparkSession, detector: str, curated: str, out: str
) -> None:
    """Relabel curated pages using a saved language detector, and overwrite ``out`` with the result.

    The original label is preserved in an additional ``previous_lang`` column.
    """
    write_dataset(
        LanguageModel.load(spark, detector).relabel(read_curated(spark, curated)),
        out,
        CURATED_PARTITION_COLUMNS,
    )
