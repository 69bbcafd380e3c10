"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, concat, explode, format_string, lit

from crawlframe.operators import estimates, trends
from crawlframe.queries import graph, index_reports
from tests.support import assert_same_rows, collect_dicts, run_sql, read_table_rows


def test_distinct_counts(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT crawl, url_host_tld AS tld, count(*) AS captures, count(DISTINCT url) AS urls,
            count(DISTINCT url_host_registered_domain) AS domains FROM crawl_index GROUP BY ALL""",
    )
    estimated = {
        (row.crawl, row.tld): row
        for row in index_reports.approx_distinct_urls(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for expected in exact:
        row = estimated[expected["crawl"], expected["tld"]]
        assert row.captures == expected["captures"]
        assert all(
            abs(row[name] - expected[name])
            <= max(0.05 * expected[name], 2 * bool(expected[name]))
            for name in ("urls", "domains")
        )


def test_record_sizes(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT crawl, trim(lower(regexp_extract(content_mime_detected, '^[^;]*'))) AS mime,
            list_sort(list(warc_record_length)) AS sizes
        FROM crawl_index WHERE warc_record_length IS NOT NULL GROUP BY ALL""",
    )
    estimated = {
        (row.crawl, row.mime): row
        for row in index_reports.approx_record_sizes(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for crawl, mime, sizes in map(dict.values, exact):
        row, rank_tolerance = estimated[crawl, mime], 0.001 * len(sizes) + 1
        assert (row.records, row.record_bytes) == (len(sizes), sum(sizes))
        for name, quantile in estimates.SIZE_QUANTILES.items():
            assert row[name] in sizes
            min_rank = bisect_left(sizes, row[name]) + 1
            max_rank = bisect_right(sizes, row[name])
            assert (
                min_rank - rank_tolerance
                <= quantile * len(sizes)
                <= max_rank + rank_tolerance
            )


def test_top_link_hosts(spark, data_dir):
    exact = dict(
        map(
            dict.values,
            run_sql(
                data_dir,
                f"SELECT dst_host, count(*) FROM ({graph.EXPLODE_LINKS_SQL}) GROUP BY ALL",
            ),
        )
    )
    total = sum(exact.values())
    estimated = graph.approx_top_link_hosts(spark, data_dir).collect()
    assert {row.host for row in estimated} >= {
        host for host, links in exact.items() if links >= 0.01 * total
    }
    for row in estimated:
        assert row.total_links == total and exact[row.host] >= 0.005 * total >= abs(
            row.links - exact[row.host]
        )


def test_top_link_hosts_when_cardinality_exceeds_sketch_capacity(spark):
    host_expr = "CASE WHEN id % 100 = 0 THEN 'just-in' WHEN id % 204 = 1 THEN 'just-out' ELSE string(id) END"
    [row] = estimates.top_link_hosts(
        spark.range(600_000).selectExpr(f"array('//' || {host_expr}) AS outlinks")
    ).collect()
    assert row == ("just-in", pytest.approx(6_000, abs=3_000), 600_000)


def test_crawl_overlap(spark, data_dir):
    urls_by_crawl = {}
    for row in read_table_rows(data_dir, "crawl_index"):
        if row["url"] is not None:
            urls_by_crawl.setdefault(row["crawl"], set()).add(row["url"])
    estimated = sorted(index_reports.approx_crawl_overlap(spark, data_dir).collect())
    assert [row[:2] for row in estimated] == list(
        combinations(sorted(urls_by_crawl), 2)
    )
    for a, b, union_size, intersection_size, jaccard in estimated:
        exact = len(urls_by_crawl[a] | urls_by_crawl[b]), len(
            urls_by_crawl[a] & urls_by_crawl[b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.05 * exact[0] + 2
        )
        assert (
            0 <= intersection_size <= union_size
            and jaccard == intersection_size / union_size
        )


def test_crawl_overlap_of_large_crawls(spark):
    index_df = spark.range(1_200_000).selectExpr(
        "string(id DIV 400000) AS crawl", "string(id - id DIV 400000 * 100000) AS url"
    )
    estimated = [
        count
        for row in sorted(estimates.estimate_crawl_overlap(index_df).collect())
        for count in row[2:4]
    ]
    assert estimated == pytest.approx(
        [700_000, 100_000, 800_000, 0, 700_000, 100_000], abs=20_000
    )


@pytest.mark.parametrize(
    "estimate", [estimates.estimate_distinct_counts, estimates.estimate_crawl_overlap]
)
def test_estimates_are_invariant_to_duplicates_order_and_partitioning(spark, estimate):
    index_df = spark.range(0, 150_000, 1, 1).selectExpr(
        "string(id % 2) AS crawl",
        "string(id % 99999) AS url",
        "string(id % 17001) AS url_host_registered_domain",
        "'edu' AS url_host_tld",
    )
    shuffled_df = index_df.union(index_df.filter("url LIKE '%1'")).repartition(5)
    assert_same_rows(
        estimate(shuffled_df).drop("captures"), collect_dicts(estimate(index_df))
    )


def test_url_churn_when_crawl_count_exceeds_bitmask_word_size(spark):
    urls = array(
        lit("always"),
        concat(lit("own "), "id"),
        concat(lit("alternating "), col("id") % 2),
    )
    index_df = spark.range(130).select(
        format_string("%03d", "id").alias("crawl"), explode(urls).alias("url")
    )
    churn_counts = [row[2:] for row in sorted(trends.url_churn(index_df).collect())]
    assert churn_counts == [(3, 0, 3, 0, 0), (3, 1, 2, 0, 2)] + [(3, 1, 1, 1, 2)] * 128
