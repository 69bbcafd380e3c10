"""Approximate aggregations using mergeable sketches: one scan, and a shuffle whose size doesn't grow with the data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    lower,
    percentile_approx,
    substring_index,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trim,
    when,
    xxhash64,
)

from crawlframe.operators.links import explode_links
from crawlframe.operators.ranking import crawl_array, crawl_names
from crawlframe.runtime import checkpoint, coalesce_for_aggregation

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that count and has a standard error of
# 0.8% beyond it. Unlike HyperLogLog's, its estimate doesn't depend on row order or partitioning.
LOG_SKETCH_ENTRIES = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of the total row count.
_TRACKED_PER_REPORTED = 10


def estimate_distinct_counts(index: DataFrame) -> DataFrame:
    """Return the exact ``captures`` count and approximate distinct ``urls`` and ``domains`` per crawl and TLD."""
    return (
        coalesce_for_aggregation(index)
        .groupBy("crawl", col("url_host_tld").alias("tld"))
        .agg(
            count("*").alias("captures"),
            theta_sketch_estimate(_theta_sketch("url")).alias("urls"),
            theta_sketch_estimate(_theta_sketch("url_host_registered_domain")).alias(
                "domains"
            ),
        )
    )


def summarize_record_sizes(index: DataFrame) -> DataFrame:
    """Return the exact count and sum, and approximate quantiles, of record sizes per crawl and base MIME type."""
    length = col("warc_record_length")
    mime = trim(lower(substring_index("content_mime_detected", ";", 1))).alias("mime")
    quantiles = percentile_approx(
        length, list(SIZE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        coalesce_for_aggregation(index.filter(length.isNotNull()))
        .groupBy("crawl", mime)
        .agg(
            count("*").alias("records"),
            F.sum(length).alias("record_bytes"),
            *(quantiles[i].alias(name) for i, name in enumerate(SIZE_QUANTILES)),
        )
    )


def top_link_hosts(pages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every host that receives at least ``min_share`` of all links, and none with under half that share."""
    share_threshold = 0.75 * min_share
    max_hosts = math.ceil(2 / min_share)
    top_hosts = call_function(
        "approx_top_k",
        col("dst_host"),
        lit(max_hosts),
        lit(max_hosts * _TRACKED_PER_REPORTED),
    )
    summary = coalesce_for_aggregation(explode_links(pages)).agg(
        top_hosts.alias("hosts"), count("*").alias("total_links")
    )
    hosts = summary.select(inline("hosts").alias("host", "links"), "total_links")
    return hosts.filter(col("links") >= share_threshold * col("total_links"))


def estimate_crawl_overlap(index: DataFrame) -> DataFrame:
    """Estimate the URL union and intersection sizes for each pair of crawls, using one sketch per crawl."""
    with_url = coalesce_for_aggregation(index.filter(col("url").isNotNull()))
    sketches = checkpoint(
        with_url.groupBy("crawl").agg(_theta_sketch("url").alias("urls"))
    )
    later_crawls = F.filter(
        crawl_array(crawl_names(sketches)), lambda crawl: crawl > col("crawl_a")
    )
    crawl_pairs = sketches.toDF("crawl_a", "a").withColumn(
        "crawl_b", explode(later_crawls)
    )
    sketch_pairs = crawl_pairs.join(sketches.toDF("crawl_b", "b"), "crawl_b")

    union_size = theta_sketch_estimate(theta_union("a", "b", LOG_SKETCH_ENTRIES))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return sketch_pairs.select(
        "crawl_a",
        "crawl_b",
        union_size.alias("union_urls"),
        intersection_size.alias("shared_urls"),
        (intersection_size / union_size).alias("jaccard"),
    )


def _theta_sketch(column: str) -> Column:
    # Hash first: the sketch skips empty strings but not their hashes, and numeric input is cheaper to aggregate.
    return theta_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), LOG_SKETCH_ENTRIES
    )
