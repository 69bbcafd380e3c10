"""Top-k ranking and crawl ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from crawlframe.runtime import collect_bounded

# Enough for decades of daily crawls.
MAX_CRAWLS = 10_000


def top_k(
    df: DataFrame,
    k: int,
    *order_by: Column | str,
    per: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, overall or per group, ranked from 1.

    Each task computes a local top ``k`` first, so only those candidates are shuffled.
    """
    candidates = df if per else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return candidates.withColumn(rank, row_number).filter(col(rank) <= k)


def crawl_names(df: DataFrame) -> list[str]:
    """Return the distinct crawls in ``df`` sorted by name, which is also chronological order."""
    return sorted(
        row.crawl
        for row in collect_bounded(
            df.select("crawl").dropna().distinct(), MAX_CRAWLS, "crawls"
        )
    )


def crawl_position(crawls: Sequence[str]) -> Column:
    """Return the zero-based index of the ``crawl`` column's value in ``crawls``."""
    return (array_position(crawl_array(crawls), col("crawl")) - 1).cast("int")


def crawl_array(crawls: Sequence[str]) -> Column:
    """Return the crawl names as an array column."""
    return lit(list(crawls)).cast("array<string>")
