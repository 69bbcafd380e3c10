"""Jobs that run once per nested sample tier, to show how results and run times scale with sample size.

The output root holds a directory for each tier, the comparison in ``_report``, and one row per tier in ``_runs``.
Tiers run sequentially so that resource contention doesn't distort their timings.
"""

import logging
import time
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from crawlframe import schemas
from crawlframe.config import Paths
from crawlframe.operators.features import build_text_features, with_tf_idf
from crawlframe.operators.quality import outcome_shares, parse_success
from crawlframe.operators.sampling import DEFAULT_SEED, in_tier
from crawlframe.operators.topic_reports import topic_summaries
from crawlframe.operators.topics import Corpus
from crawlframe.plans import topics
from crawlframe.plans.curation import curate
from crawlframe.runtime import create_local_df, materialize, release
from crawlframe.schemas import BOOLEAN, DOUBLE, LONG, STRING
from crawlframe.sources.datasets import (
    read_curated,
    read_offsets,
    write_and_read,
    write_curated,
    write_dataset,
)

log = logging.getLogger(__name__)

_RUN = schemas.struct(tier=STRING, seconds=DOUBLE)
_PARSE_RUN = schemas.struct(
    _RUN, pages=LONG, pages_per_second=DOUBLE, success_rate=DOUBLE, meets_target=BOOLEAN
)
_TOPIC_RUN = schemas.struct(
    _RUN, documents=LONG, log_likelihood=DOUBLE, log_perplexity=DOUBLE
)


def parse_tiers(
    spark: SparkSession,
    paths: Paths,
    offsets: str,
    out_root: str,
    tiers: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Curate each tier of ``offsets`` as a separate dataset, and compare their outcomes, statuses and languages.

    ``_runs`` records each tier's throughput and its success rate against the target. Returns the written report.
    """
    offsets_df = read_offsets(spark, offsets)
    reports = {}
    runs = []
    for tier, fraction in tiers.items():
        start_time = time.monotonic()
        write_curated(
            curate(offsets_df.filter(in_tier(fraction, seed)), paths),
            f"{out_root}/{tier}",
        )
        elapsed = time.monotonic() - start_time
        pages = read_curated(spark, f"{out_root}/{tier}")
        stats = parse_success(pages).first()
        runs.append(
            (
                tier,
                elapsed,
                stats.pages,
                stats.pages / elapsed,
                stats.success_rate,
                stats.meets_target,
            )
        )
        reports[tier] = outcome_shares(pages)
    return _write_tier_reports(spark, out_root, reports, runs, _PARSE_RUN)


def fit_tier_topics(
    spark: SparkSession,
    curated: str,
    out_root: str,
    tiers: Mapping[str, float],
    paths: Paths = Paths(),
    k: int = 20,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
    lang: str = "en",
) -> DataFrame:
    """Fit a topic model on the TF-IDF vectors of each tier of curated pages, and report topics and their coherence.

    Each tier's directory holds its own ``features`` and ``topics``. ``_runs`` records each model's log-likelihood
    and log-perplexity bounds. Returns the written report.
    """
    documents = topics.read_documents(spark, curated, paths, lang)
    reports = {}
    runs = []
    for tier, fraction in tiers.items():
        start_time = time.monotonic()
        features_path = f"{out_root}/{tier}/features"
        topics_path = f"{out_root}/{tier}/topics"
        features, vocabulary = build_text_features(
            documents.filter(in_tier(fraction, seed, "offset"))
        )
        term_counts = materialize(features.select(schemas.FEATURES.names))
        topics.write_weighted_features(
            with_tf_idf(term_counts), vocabulary, features_path
        )
        release(term_counts)

        vectors = topics.read_features(spark, features_path)
        corpus = Corpus(vectors)
        model = corpus.fit(k, max_iter, seed)
        topics.write_topics(model, vectors, topics_path)
        runs.append(
            (
                tier,
                time.monotonic() - start_time,
                corpus.documents,
                *corpus.bounds(model),
            )
        )

        summaries = topic_summaries(
            topics.read_model_topics(spark, topics_path), vectors, vocabulary
        )
        document_count = lit(corpus.documents).cast("bigint").alias("documents")
        reports[tier] = summaries.select(
            "topic",
            document_count,
            lit(corpus.vocabulary_size).alias("vocabulary_size"),
            *summaries.columns[1:],
        )
    return _write_tier_reports(spark, out_root, reports, runs, _TOPIC_RUN)


def _write_tier_reports(
    spark: SparkSession,
    out_root: str,
    reports: Mapping[str, DataFrame],
    runs: list[tuple],
    run_schema: StructType,
) -> DataFrame:
    for run in runs:
        log.info("Finished %s", dict(zip(run_schema.names, run)))
    write_dataset(create_local_df(spark, runs, run_schema), f"{out_root}/_runs")
    labelled = (
        report.select(lit(tier).alias("tier"), "*") for tier, report in reports.items()
    )
    return write_and_read(reduce(DataFrame.union, labelled), f"{out_root}/_report")
