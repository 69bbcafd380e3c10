"""Queries that track changes across crawls."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators import graph_metrics, links, trends
from crawlframe.operators.pagerank import pagerank
from crawlframe.operators.ranking import crawl_names
from crawlframe.queries.features import corpus_sql
from crawlframe.queries.graph import SITE_GRAPH_SQL, pagerank_sql
from crawlframe.queries.inputs import LATEST_CRAWL, PREVIOUS_CRAWL, Tables
from crawlframe.queries.sql_terms import IS_OK

_BEFORE = f"(crawl = '{PREVIOUS_CRAWL}')"
_AFTER = f"(crawl = '{LATEST_CRAWL}')"


def domain_dynamics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each domain's captures in the last two crawls and classify it as new, retained or gone."""
    return trends.domain_dynamics(
        Tables(spark, sf_dir)["crawl_index"], PREVIOUS_CRAWL, LATEST_CRAWL
    )


DOMAIN_DYNAMICS_SQL = f"""
SELECT url_host_registered_domain AS domain,
    count(*) FILTER {_BEFORE} AS pages_before, count(*) FILTER {_AFTER} AS pages_after,
    pages_after - pages_before AS change,
    CASE WHEN pages_before = 0 THEN 'new' WHEN pages_after = 0 THEN 'gone' ELSE 'retained' END AS state
FROM crawl_index WHERE ({_BEFORE} OR {_AFTER}) AND url_host_registered_domain IS NOT NULL GROUP BY 1"""


def url_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the retained, dropped, returning and first-seen URLs in each crawl."""
    return trends.url_churn(Tables(spark, sf_dir)["crawl_index"])


URL_CHURN_SQL = """
WITH crawls AS (SELECT crawl, lag(crawl) OVER (ORDER BY crawl) AS previous_crawl FROM crawl_index GROUP BY crawl),
sightings AS (
    SELECT crawl, url, lag(crawl) OVER (PARTITION BY url ORDER BY crawl) AS last_seen
    FROM crawl_index WHERE url IS NOT NULL GROUP BY crawl, url
)
SELECT *, coalesce(lag(urls) OVER (ORDER BY crawl), 0) - retained AS gone
FROM (
    SELECT crawl, previous_crawl, count(url) AS urls, count(url) FILTER (last_seen = previous_crawl) AS retained,
        count(url) FILTER (last_seen IS NULL) AS first_seen, count(url) FILTER (last_seen < previous_crawl) AS returned
    FROM crawls LEFT JOIN sightings USING (crawl) GROUP BY ALL
)"""


def content_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag pages whose body or main text changed between the last two crawls."""
    return trends.content_changes(
        Tables(spark, sf_dir)["curated_pages"], PREVIOUS_CRAWL, LATEST_CRAWL
    )


CONTENT_CHANGES_SQL = f"""
WITH good AS (SELECT url, crawl, digest, coalesce(text, '') AS text FROM curated_pages WHERE {IS_OK})
SELECT url, bool_and(earlier.digest <> later.digest) AS body_changed,
    bool_and(earlier.text <> later.text) AS text_changed
FROM (FROM good WHERE {_BEFORE}) earlier JOIN (FROM good WHERE {_AFTER}) later USING (url) GROUP BY url"""


def term_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each term's document frequency between the last two crawls."""
    return trends.term_trends(
        Tables(spark, sf_dir).english_documents, PREVIOUS_CRAWL, LATEST_CRAWL
    )


TERM_TRENDS_SQL = f"""{corpus_sql()}
SELECT term, count(*) FILTER {_BEFORE} AS docs_before, count(*) FILTER {_AFTER} AS docs_after,
    ((docs_after + 1) / (SELECT count(*) + 1 FROM docs WHERE {_AFTER}))
        / ((docs_before + 1) / (SELECT count(*) + 1 FROM docs WHERE {_BEFORE})) AS lift
FROM counts JOIN vocabulary USING (term) GROUP BY term"""


def edge_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify domain graph edges as new, retained or gone between the last two crawls."""
    tables = Tables(spark, sf_dir)
    domain_links = links.registered_links(
        tables["curated_pages"], tables.host_suffixes, per=["crawl"]
    )
    return graph_metrics.edge_churn(domain_links, PREVIOUS_CRAWL, LATEST_CRAWL)


EDGE_CHURN_SQL = f"""{SITE_GRAPH_SQL}
SELECT domain, dst_domain, count(*) FILTER {_BEFORE} AS weight_before, count(*) FILTER {_AFTER} AS weight_after,
    CASE WHEN weight_before = 0 THEN 'new' WHEN weight_after = 0 THEN 'gone' ELSE 'retained' END AS state
FROM site_links WHERE {_BEFORE} OR {_AFTER} GROUP BY domain, dst_domain"""


def pagerank_by_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute PageRank on each crawl's domain graph and add each domain's score from the previous crawl."""
    tables = Tables(spark, sf_dir)
    pages = tables["curated_pages"]
    ranks = pagerank(
        links.registered_edges(pages, tables.host_suffixes, per=["crawl"]), per="crawl"
    )
    return trends.with_previous_score(ranks, crawl_names(pages), "domain", "pagerank")


PAGERANK_BY_CRAWL_SQL = f"""
WITH ranks AS MATERIALIZED ({pagerank_sql("crawl")}),
crawls AS (SELECT crawl, lag(crawl) OVER (ORDER BY crawl) AS previous FROM curated_pages GROUP BY crawl)
SELECT crawl, later.domain, later.pagerank, earlier.pagerank AS previous_pagerank
FROM ranks later JOIN crawls ON later.graph = crawl
    LEFT JOIN ranks earlier ON earlier.graph = previous AND earlier.domain = later.domain"""
