"""End-to-end pipelines. Each stage writes a dataset under ``out`` that the next stage reads.

Rerunning with the same ``out`` resumes from the first unfinished or changed stage.
"""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.config import Paths
from crawlframe.operators.quality import SUCCESS_TARGET, parse_success
from crawlframe.operators.selection import Selection, select_captures
from crawlframe.plans.curation import parse_archives
from crawlframe.plans.graph import build_links
from crawlframe.plans.stages import Stage, run_stages
from crawlframe.plans.topics import build_features, run_topics
from crawlframe.runtime import materialize
from crawlframe.sources.cdx import cdx_offsets, read_cdx_lines
from crawlframe.sources.datasets import (
    read_curated,
    read_index,
    read_offsets,
    write_offsets,
)


def index_to_edges(
    spark: SparkSession, paths: Paths, selection: Selection, out: str
) -> None:
    """Build the link graph from the URL index, in the stages ``offsets``, ``curated`` and ``edges``."""
    offsets = f"{out}/offsets"
    curated = f"{out}/curated"

    def select_offsets() -> None:
        index = _filter_to_staged_files(
            read_index(spark, paths.required("index")), paths
        )
        write_offsets(select_captures(index, selection), offsets)

    stages = [
        Stage("offsets", [paths.index, paths.staged_files, selection], select_offsets),
        _parse_stage(spark, paths, offsets, curated),
        Stage("edges", [], lambda: build_links(spark, curated, f"{out}/edges")),
    ]
    run_stages(spark, out, stages)


def cdx_to_curated(
    spark: SparkSession, paths: Paths, crawl: str, cdx: str, out: str
) -> bool:
    """Convert a CDX download to ``offsets``, parse them into ``curated`` pages, and validate the result.

    Raises ``RuntimeError`` if the page and offset counts differ. Returns whether the success rate meets its target.
    """
    offsets = f"{out}/offsets"
    curated = f"{out}/curated"

    def convert() -> None:
        write_offsets(
            _filter_to_staged_files(
                cdx_offsets(read_cdx_lines(spark, cdx), crawl), paths
            ),
            offsets,
        )

    stages = [
        Stage("offsets", [cdx, crawl, paths.staged_files], convert),
        _parse_stage(spark, paths, offsets, curated),
    ]
    run_stages(spark, out, stages)

    expected_count = read_offsets(spark, offsets).count()
    stats = parse_success(read_curated(spark, curated)).first()
    if stats.pages != expected_count:
        raise RuntimeError(
            f"{curated} has {stats.pages:,} rows for {expected_count:,} offsets"
        )
    target_status = (
        f"{'meets' if stats.meets_target else 'misses'} the {SUCCESS_TARGET:.0%} target"
    )
    print(
        f"{stats.ok_pages:,} of {stats.pages:,} pages are ok ({stats.success_rate or 0:.1%}), which {target_status}"
    )
    return bool(stats.meets_target)


def archives_to_topics(
    spark: SparkSession,
    paths: Paths,
    offsets: str,
    out: str,
    k: int = 20,
    max_iter: int = 20,
) -> None:
    """Build a topic model from ``offsets``, in the stages ``curated``, ``features`` and ``topics``."""
    curated = f"{out}/curated"
    features = f"{out}/features"
    stages = [
        _parse_stage(spark, paths, offsets, curated),
        Stage("features", [], lambda: build_features(spark, curated, features, paths)),
        Stage(
            "topics",
            [k, max_iter],
            lambda: run_topics(spark, features, f"{out}/topics", k, max_iter),
        ),
    ]
    run_stages(spark, out, stages)


def _parse_stage(
    spark: SparkSession, paths: Paths, offsets: str, curated: str
) -> Stage:
    return Stage(
        "curated",
        [offsets, paths.archive_base, paths.stop_words],
        lambda: parse_archives(spark, paths, offsets, curated),
    )


def _filter_to_staged_files(captures: DataFrame, paths: Paths) -> DataFrame:
    if not paths.staged_files:
        return captures
    filenames = captures.sparkSession.read.schema("warc_filename string").parquet(
        paths.staged_files
    )
    # Materializing just the filenames gives Spark accurate size statistics for choosing a broadcast join.
    return captures.join(materialize(filenames), "warc_filename", "left_semi").select(
        captures.columns
    )
