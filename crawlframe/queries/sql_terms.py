"""SQL fragments shared by the DuckDB queries."""

IS_OK = "(parse_errors IS NULL AND digest IS NOT NULL)"

VALID_TIMESTAMP = """CASE WHEN regexp_full_match("timestamp", '[0-9]{14}')
    AND strftime(try_strptime("timestamp", '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = "timestamp" THEN "timestamp" END"""


def host_sql(url: str) -> str:
    """Build a SQL expression that returns a URL's host, or ``''`` if it has none."""
    authority = f"regexp_extract({url}, '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2)"
    host = rf"regexp_extract(regexp_replace({authority}, '(?s).*@', ''), '^(\[[^\[\]]*\]|[^\[\]:]*)(:[^\[\]]*)?$', 1)"
    return f"coalesce(lower(trim({host}, '[]')), '')"


def is_ip_address_sql(host: str) -> str:
    """Build a SQL predicate that checks whether a host is an IP address."""
    return f"(contains({host}, ':') OR regexp_full_match({host}, '[0-9.]+'))"
