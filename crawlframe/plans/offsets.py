"""Jobs that build offsets datasets from the columnar index or from a CDX download."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlframe import schemas
from crawlframe.config import Paths
from crawlframe.operators.sampling import (
    DEFAULT_SEED,
    fraction_tiers,
    sample_tiers_by_size,
)
from crawlframe.operators.selection import (
    Selection,
    to_offsets,
    filter_captures,
    select_captures,
)
from crawlframe.runtime import checkpoint, map_concurrently
from crawlframe.sources.cdx import cdx_offsets, read_cdx_lines, rejected_lines
from crawlframe.sources.datasets import (
    TIER_PARTITIONS,
    read_dataset,
    read_index,
    write_dataset,
    write_offsets,
    write_tier,
)

TIER_LABEL = "edu_gov"


def filter_index(
    spark: SparkSession, paths: Paths, selection: Selection, out: str
) -> None:
    """Filter, sample and cap the index, and overwrite ``out`` with the offsets, partitioned by TLD."""
    write_offsets(
        select_captures(read_index(spark, paths.required("index")), selection), out
    )


def generate_tiers(
    spark: SparkSession,
    crawl: str,
    cdx: str,
    out_root: str,
    tiers: Mapping[str, int],
    seed: int = DEFAULT_SEED,
    partitions: int = TIER_PARTITIONS,
    label: str = TIER_LABEL,
) -> dict[str, str]:
    """Draw nested fixed-size samples from a CDX download, and write each to ``<crawl>_<label>_<tier>``.

    Returns the output path of each tier.
    """
    samples = sample_tiers_by_size(
        cdx_offsets(read_cdx_lines(spark, cdx), crawl), tiers, seed
    )
    return _write_tiers(spark, samples, f"{out_root}/{crawl}_{label}_", partitions)


def generate_fraction_tiers(
    spark: SparkSession,
    paths: Paths,
    selection: Selection,
    out_root: str,
    tiers: Mapping[str, float],
    partitions: int = TIER_PARTITIONS,
) -> dict[str, str]:
    """Write nested fractional samples of the captures matching a selection's filters to ``<out_root>/<tier>``.

    Returns the output path of each tier.
    """
    eligible = to_offsets(
        filter_captures(read_index(spark, paths.required("index")), selection)
    )
    sampled = checkpoint(
        fraction_tiers(eligible.select(schemas.OFFSETS.names), tiers, selection.seed)
    )
    samples = {name: sampled.filter(col("tier") == name).drop("tier") for name in tiers}
    return _write_tiers(spark, samples, f"{out_root}/", partitions)


def quarantine_lines(lines: DataFrame, out: str) -> DataFrame:
    """Overwrite ``out`` with the rejected CDX lines, partitioned by reason, and return them."""
    rejected = rejected_lines(lines)
    write_dataset(rejected, out, ["reason"])
    return read_dataset(lines.sparkSession, out, rejected.schema)


def convert_cdx(
    spark: SparkSession, crawl: str, cdx: str, out: str, quarantine: str | None = None
) -> None:
    """Convert a full CDX download to offsets, and write rejected lines to ``quarantine`` if it is given."""
    lines = read_cdx_lines(spark, cdx)
    write_offsets(cdx_offsets(lines, crawl), out)
    if quarantine:
        quarantine_lines(lines, quarantine)


def _write_tiers(
    spark: SparkSession, samples: Mapping[str, DataFrame], prefix: str, partitions: int
) -> dict[str, str]:
    map_concurrently(
        spark,
        lambda name: write_tier(samples[name], prefix + name, partitions),
        samples,
    )
    return {name: prefix + name for name in samples}
