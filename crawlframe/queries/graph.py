"""Queries that build the link graph from curated pages and compute graph metrics and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlframe import schemas
from crawlframe.functions.urls import registered_domain
from crawlframe.operators import estimates, graph_metrics, links
from crawlframe.operators.pagerank import pagerank
from crawlframe.operators.ranking import crawl_names
from crawlframe.operators.traversal import connected_components, link_distances
from crawlframe.plans.end_to_end import index_to_edges
from crawlframe.plans.graph import build_links, rank_domains, rank_hosts, report_links
from crawlframe.plans.incremental import merge_edges, read_merged_edges
from crawlframe.queries.inputs import LATEST_CRAWL, Tables
from crawlframe.queries.selection import LATEST_EDU_GOV_HTTPS
from crawlframe.queries.sql_terms import host_sql, is_ip_address_sql
from crawlframe.runtime import materialize, new_folder
from crawlframe.schemas import DOUBLE, STRING
from crawlframe.sources.datasets import read_dataset

_LINKS = f"""(
    SELECT url, domain, crawl, link, {host_sql("url")} AS host, {host_sql("link")} AS dst_host
    FROM (SELECT url, domain, crawl, unnest(outlinks) AS link FROM curated_pages)
)"""


def _site_graph_sql(links: str) -> str:
    """Build CTEs for ``site_links``, ``edges`` and ``vertices`` from the host-level ``links`` subquery."""
    return f"""
WITH RECURSIVE links AS MATERIALIZED {links}, sites AS MATERIALIZED (
    SELECT host, CASE WHEN {is_ip_address_sql("name")} THEN name
    ELSE array_to_string(labels[greatest(len(labels) - coalesce((
        SELECT max(len(string_split(suffix, '.'))) FROM host_suffixes WHERE ends_with('.' || name, '.' || suffix)
    ), 1), 1):], '.') END AS site
    FROM (
        SELECT host, CASE WHEN host LIKE '_%.' THEN host[:-2] ELSE host END AS name, string_split(name, '.') AS labels
        FROM (SELECT host FROM links UNION SELECT dst_host FROM links) WHERE host <> ''
    )
), site_links AS MATERIALIZED (
    SELECT crawl, source.site AS domain, target.site AS dst_domain
    FROM links JOIN sites source ON source.host = links.host JOIN sites target ON target.host = links.dst_host
), edges AS MATERIALIZED (SELECT domain, dst_domain, count(*) AS weight FROM site_links GROUP BY ALL),
vertices AS (SELECT DISTINCT unnest([domain, dst_domain]) AS domain FROM edges)"""


SITE_GRAPH_SQL = _site_graph_sql(_LINKS)


def pagerank_sql(graph: str, site_graph_ctes: str = SITE_GRAPH_SQL) -> str:
    """Build SQL for 15 PageRank iterations. The ``graph`` expression partitions links into independent graphs."""
    iteration_ctes = "".join(f""", step{step + 1} AS MATERIALIZED (
            SELECT graph, domain, n, dangles, 0.15 / n + 0.85 * (
                coalesce(inflow, 0) + sum(CASE WHEN dangles THEN pagerank ELSE 0 END) OVER (PARTITION BY graph) / n
            ) AS pagerank
            FROM step{step} LEFT JOIN (
                SELECT graph, dst_domain AS domain, sum(pagerank * share) AS inflow
                FROM shares JOIN step{step} USING (graph, domain) GROUP BY graph, dst_domain
            ) USING (graph, domain)
        )""" for step in range(15))
    return f"""{site_graph_ctes},
    graphs AS (SELECT {graph} AS graph, domain, dst_domain FROM site_links), shares AS MATERIALIZED (
        SELECT graph, domain, dst_domain, count(*) / sum(count(*)) OVER (PARTITION BY graph, domain) AS share
        FROM graphs WHERE domain <> dst_domain GROUP BY graph, domain, dst_domain
    ), step0 AS MATERIALIZED (
        SELECT graph, domain, count(*) OVER (PARTITION BY graph) AS n,
            NOT EXISTS (FROM shares s WHERE s.graph = v.graph AND s.domain = v.domain) AS dangles, 1 / n AS pagerank
        FROM (SELECT DISTINCT graph, unnest([domain, dst_domain]) AS domain FROM graphs) v
    ){iteration_ctes} SELECT graph, domain, pagerank FROM step15"""


def link_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every link with its lowercased host, or ``''`` if it has no host."""
    return links.explode_link_hosts(Tables(spark, sf_dir)["curated_pages"])


LINK_HOST_SQL = f"SELECT link, dst_host FROM {_LINKS}"


def explode_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per link with its source domain, dropping links that have no host."""
    return links.explode_links(Tables(spark, sf_dir)["curated_pages"], "domain")


EXPLODE_LINKS_SQL = f"SELECT domain, link, dst_host FROM {_LINKS} WHERE dst_host <> ''"


def domain_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count links by source domain and destination host without writing the result."""
    return links.domain_edges(Tables(spark, sf_dir)["curated_pages"])


DOMAIN_EDGES_SQL = f"SELECT domain, dst_host AS dst_domain, count(*) AS weight FROM ({EXPLODE_LINKS_SQL}) GROUP BY ALL"


def build_links_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the link job and read its edges back."""
    out = new_folder(spark, "edges")
    build_links(spark, Tables(spark, sf_dir).path("curated_pages"), out)
    return read_dataset(spark, out, schemas.EDGES)


BUILD_LINKS_JOB_SQL = DOMAIN_EDGES_SQL


def index_to_domain_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the link graph of the latest .edu and .gov pages from the URL index and staged archives."""
    out = new_folder(spark, "index-to-edges")
    index_to_edges(
        spark,
        Tables(spark, sf_dir).paths(with_archives=True),
        LATEST_EDU_GOV_HTTPS,
        out,
    )
    return read_dataset(spark, f"{out}/edges", schemas.EDGES)


def merge_domain_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the graph for previous crawls, merge in the latest crawl's links, and read it back."""
    tables = Tables(spark, sf_dir)
    graph_path = new_folder(spark, "graph")
    previous_crawls = [
        crawl for crawl in crawl_names(tables["curated_pages"]) if crawl != LATEST_CRAWL
    ]
    merge_edges(spark, tables.path("curated_pages"), previous_crawls, graph_path)
    merge_edges(spark, tables.path("curated_pages"), [LATEST_CRAWL], graph_path)
    return read_merged_edges(spark, graph_path)


MERGE_DOMAIN_EDGES_SQL = f"""
SELECT domain, dst_host AS dst_domain, count(*) AS weight, count(*) FILTER (crawl = '{LATEST_CRAWL}') AS added_weight
FROM {_LINKS} WHERE dst_host <> '' GROUP BY ALL"""


def approx_top_link_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hosts that receive approximately 1% or more of all links, without building the graph."""
    return estimates.top_link_hosts(Tables(spark, sf_dir)["curated_pages"], 0.01)


def registered_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each distinct destination host to its registered domain."""
    tables = Tables(spark, sf_dir)
    hosts = (
        links.explode_links(tables["curated_pages"])
        .select(col("dst_host").alias("host"))
        .distinct()
    )
    return hosts.withColumn(
        "registered_domain", registered_domain(col("host"), tables.host_suffixes)
    )


REGISTERED_DOMAINS_SQL = f"""{SITE_GRAPH_SQL}
SELECT host, site AS registered_domain FROM sites WHERE host IN (SELECT dst_host FROM links)"""


def host_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the host-to-host link graph."""
    return links.host_edges(Tables(spark, sf_dir)["curated_pages"])


HOST_EDGES_SQL = f"""
SELECT host, dst_host, count(*) AS weight FROM {_LINKS} WHERE host <> '' AND dst_host <> '' GROUP BY ALL"""


def registered_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the link graph between registered domains, used by the degree and ranking queries."""
    tables = Tables(spark, sf_dir)
    return links.registered_edges(tables["curated_pages"], tables.host_suffixes)


REGISTERED_EDGES_SQL = f"{SITE_GRAPH_SQL} SELECT * FROM edges"


def result_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the graph between registered domains as a result dataset and read it back."""
    tables = Tables(spark, sf_dir)
    out = new_folder(spark, "edges")
    build_links(spark, tables.path("curated_pages"), out, "registered", tables.paths())
    return read_dataset(spark, out, schemas.EDGES)


RESULT_SINK_SQL = REGISTERED_EDGES_SQL


def domain_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each domain's in-degree and out-degree, both unweighted and weighted by link count."""
    return graph_metrics.compute_degrees(registered_edges(spark, sf_dir))


_DEGREES = """
SELECT domain, coalesce(i.degree, 0) AS in_degree, coalesce(o.degree, 0) AS out_degree,
    coalesce(i.weight, 0)::BIGINT AS in_weight, coalesce(o.weight, 0)::BIGINT AS out_weight
FROM (SELECT dst_domain AS domain, count(*) AS degree, sum(weight) AS weight FROM edges GROUP BY dst_domain) i
    FULL JOIN (SELECT domain, count(*) AS degree, sum(weight) AS weight FROM edges GROUP BY domain) o USING (domain)"""

DOMAIN_DEGREES_SQL = SITE_GRAPH_SQL + _DEGREES


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count domains by in-degree and by out-degree."""
    return graph_metrics.degree_distribution(domain_degrees(spark, sf_dir))


DEGREE_DISTRIBUTION_SQL = f"""
SELECT direction, degree, count(*) AS domains
FROM (SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree FROM ({DOMAIN_DEGREES_SQL}))
GROUP BY ALL"""


def tld_link_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate cross-domain links by source and destination TLD."""
    return graph_metrics.tld_flows(registered_edges(spark, sf_dir))


TLD_LINK_FLOWS_SQL = f"""{SITE_GRAPH_SQL}
SELECT *, weight / sum(weight) OVER (PARTITION BY tld) AS share
FROM (
    SELECT CASE WHEN NOT {is_ip_address_sql("domain")} THEN string_split(domain, '.')[-1] END AS tld,
        CASE WHEN NOT {is_ip_address_sql("dst_domain")} THEN string_split(dst_domain, '.')[-1] END AS dst_tld,
        count(*) AS edges, sum(weight)::BIGINT AS weight
    FROM edges WHERE domain <> dst_domain GROUP BY ALL
)"""


def link_locality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each domain's share of internal links and the number of its link targets that link back."""
    return graph_metrics.link_locality(registered_edges(spark, sf_dir))


LINK_LOCALITY_SQL = f"""{SITE_GRAPH_SQL}
SELECT domain, coalesce(sum(weight) FILTER (internal), 0)::BIGINT AS internal_links,
    coalesce(sum(weight) FILTER (NOT internal), 0)::BIGINT AS external_links,
    internal_links / sum(weight) AS internal_share,
    count(*) FILTER (NOT internal) AS targets, count(*) FILTER (NOT internal AND returned) AS mutual_targets
FROM (
    SELECT *, domain = dst_domain AS internal,
        EXISTS (FROM edges back WHERE back.domain = e.dst_domain AND back.dst_domain = e.domain) AS returned
    FROM edges e
) GROUP BY domain"""


def uncrawled_link_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find linked domains that are absent from the crawl index, to identify gaps in graph coverage."""
    return graph_metrics.uncrawled_targets(
        registered_edges(spark, sf_dir), Tables(spark, sf_dir)["crawl_index"]
    )


UNCRAWLED_LINK_TARGETS_SQL = f"""{SITE_GRAPH_SQL}
SELECT dst_domain AS domain, count(*) AS linking_domains, sum(weight)::BIGINT AS links
FROM edges ANTI JOIN crawl_index ON dst_domain = lower(url_host_registered_domain)
WHERE edges.domain <> dst_domain GROUP BY dst_domain"""


def domain_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each domain's weighted PageRank after 15 iterations and read it back."""
    tables = Tables(spark, sf_dir)
    out = new_folder(spark, "ranks")
    rank_domains(spark, tables.path("curated_pages"), out, tables.paths())
    return read_dataset(spark, out, schemas.struct(domain=STRING, pagerank=DOUBLE))


DOMAIN_PAGERANK_SQL = f"SELECT domain, pagerank FROM ({pagerank_sql('0')})"


def top_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 domains for each of PageRank, in-degree and out-degree."""
    edges = materialize(registered_edges(spark, sf_dir))
    degrees = graph_metrics.compute_degrees(edges)
    return graph_metrics.top_domains(
        {"pagerank": pagerank(edges), "in_degree": degrees, "out_degree": degrees}, 20
    )


TOP_DOMAINS_SQL = f"""
SELECT metric, (row_number() OVER (PARTITION BY metric ORDER BY round(score, 12) DESC, domain))::INT AS rank,
    domain, score
FROM (
    SELECT unnest(['pagerank', 'in_degree', 'out_degree']) AS metric, domain,
        unnest([pagerank, in_degree, out_degree]) AS score
    FROM ({DOMAIN_PAGERANK_SQL}) JOIN ({DOMAIN_DEGREES_SQL}) USING (domain)
) QUALIFY rank <= 20"""


def link_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the link job and report each domain's degrees and PageRank from the saved edges."""
    tables = Tables(spark, sf_dir)
    edges_path = new_folder(spark, "edges")
    build_links(spark, tables.path("curated_pages"), edges_path)
    return report_links(
        spark,
        edges_path,
        new_folder(spark, "link-report"),
        tables.path("host_suffixes"),
    )


_STORED_SITE_GRAPH = _site_graph_sql(
    f"(SELECT crawl, lower(domain) AS host, dst_host FROM {_LINKS})"
)

LINK_REPORT_JOB_SQL = f"""
SELECT * REPLACE (CASE WHEN top_rank <= 20 THEN top_rank::INT END AS top_rank) FROM (
    SELECT *, row_number() OVER (ORDER BY round(pagerank, 12) DESC, domain) AS top_rank
    FROM ({_STORED_SITE_GRAPH} {_DEGREES})
        JOIN (SELECT domain, pagerank FROM ({pagerank_sql("0", _STORED_SITE_GRAPH)})) USING (domain)
)"""


def host_pagerank_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute host PageRank to within 0.05%, stopping after the first checkpoint and resuming if not converged."""
    curated_path = Tables(spark, sf_dir).path("curated_pages")
    out = new_folder(spark, "host-ranks")
    if not rank_hosts(spark, curated_path, out, max_saves=1):
        rank_hosts(spark, curated_path, out)
    return read_dataset(
        spark, f"{out}/ranks", schemas.struct(host=STRING, pagerank=DOUBLE)
    )


def domain_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the domain graph's connected components, to identify the giant component and isolated clusters."""
    return connected_components(registered_edges(spark, sf_dir))


DOMAIN_COMPONENTS_SQL = f"""{SITE_GRAPH_SQL},
neighbours AS (SELECT unnest([domain, dst_domain]) AS domain, unnest([dst_domain, domain]) AS other FROM edges),
labels(domain, component) USING KEY (domain) AS (
    SELECT domain, domain FROM vertices
    UNION ALL
    SELECT other, min(changed.component)
    FROM labels changed JOIN neighbours USING (domain) JOIN recurring.labels known ON known.domain = other
    WHERE changed.component < known.component GROUP BY other
)
SELECT domain, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels"""


def link_distance_from_gov(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each domain's shortest-path distance, in hops, from any .gov domain."""
    return link_distances(
        registered_edges(spark, sf_dir), col("domain").endswith(".gov")
    )


LINK_DISTANCE_FROM_GOV_SQL = f"""{SITE_GRAPH_SQL},
reached(domain, hops) USING KEY (domain) AS (
    SELECT domain, 0 FROM vertices WHERE domain LIKE '%.gov'
    UNION ALL
    SELECT DISTINCT dst_domain, hops + 1 FROM reached JOIN edges USING (domain)
    WHERE dst_domain NOT IN (SELECT domain FROM recurring.reached)
)
SELECT domain, hops FROM vertices LEFT JOIN reached USING (domain)"""
