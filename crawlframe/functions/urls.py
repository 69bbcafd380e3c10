"""URL expressions: hosts, registered domains, canonicalization and link resolution.

These use regexes because ``parse_url`` rejects the spaces, underscores, accents and unescaped
percent signs common in crawled links, which would silently drop edges.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    greatest,
    left,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from crawlframe.functions.expressions import bind

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_USER = r"(?:[^/?#@]*+@)*+"
_HOST = r"\[[^\[\]/?#]++\]|[^\[\]/?#:]++"
_PORT = r"(?::[^\[\]/?#]*+)?+"
_AUTHORITY_END = r"(?![^/?#])"

_URL_HOST = rf"^(?:{_SCHEME})?//{_USER}({_HOST}){_PORT}{_AUTHORITY_END}"
_URL_PARTS = (
    rf"(?s)^(?:({_SCHEME}//)({_USER})({_HOST})({_PORT}){_AUTHORITY_END}/?([^#]*))?.*"
)
_UNMATCHED_BRACKET = (
    rf"^(?:{_SCHEME})?//{_USER}(?:[^\[\]/?#]++|\[[^\[\]/?#]*+\])*+[\[\]]"
)
_BASE_PARTS = rf"^({_SCHEME})(//[^/?#]*)?([^?#]*)([^#]*)"
_HREF_PARTS = r"(?s)^(//[^/?#]*)?([^?#]*)(.*)"


def url_host(url: Column) -> Column:
    """Extract the lowercased host without userinfo, port or IPv6 brackets, or ``''`` if the URL has no host."""
    host = btrim(regexp_extract(url, _URL_HOST, 1), lit("[]"))
    return coalesce(lower(host), lit(""))


def host_tld(host: Column) -> Column:
    """Return the label after the last dot if it is two or more letters, digits or hyphens, otherwise ``''``."""
    return regexp_extract(host, r"\.([a-z0-9-]{2,})\z", 1)


def is_ip_address(host: Column) -> Column:
    """Check whether a host contains a colon (IPv6) or consists only of digits and dots (IPv4)."""
    return host.contains(":") | (ltrim(host, lit("0123456789.")) == "")


def strip_trailing_dot(host: Column) -> Column:
    """Remove one trailing dot, unless the host is just ``.``."""
    return when(
        host.endswith(".") & (host != "."), left(host, length(host) - 1)
    ).otherwise(host)


def registered_domain(host: Column, suffixes: Iterable[str]) -> Column:
    """Return a host's registered domain: its longest matching suffix plus one label, or else its last two labels.

    An IP address is its own domain. This takes one set lookup per suffix length and needs no join.
    """
    suffixes_by_label_count: dict[int, list[str]] = {}
    for suffix in suffixes:
        suffixes_by_label_count.setdefault(suffix.count(".") + 1, []).append(suffix)

    hostname = strip_trailing_dot(host)
    domain = when(is_ip_address(hostname), hostname)
    for label_count in sorted(suffixes_by_label_count.keys() - {1}, reverse=True):
        matches_suffix = substring_index(hostname, ".", -label_count).isin(
            suffixes_by_label_count[label_count]
        )
        domain = domain.when(
            matches_suffix, substring_index(hostname, ".", -label_count - 1)
        )
    return domain.otherwise(substring_index(hostname, ".", -2))


def canonical_url(url: Column) -> Column:
    """Normalize a URL: lowercase the scheme and host, drop the default port and fragment, use ``/`` for an empty path.

    The result is null unless the URL has both a scheme and a host.
    """

    def build_url(parts: Column) -> Column:
        scheme, user, host, port, path_query = (parts[idx] for idx in range(5))
        is_default_port = concat(lower(scheme), port).isin("http://:80", "https://:443")
        port_suffix = when(is_default_port, "").otherwise(port)
        return when(
            host != "",
            concat(lower(scheme), user, lower(host), port_suffix, lit("/"), path_query),
        )

    # No component can contain "#", so it is a safe delimiter for extracting them all with one regex match.
    return bind(
        split(regexp_replace(url, _URL_PARTS, "$1#$2#$3#$4#$5"), "#"), build_url
    )


def resolve_links(page_url: Column, hrefs: Column) -> Column:
    """Resolve an array of hrefs against the page URL per RFC 3986, preserving order and duplicates.

    Hrefs with an unmatched bracket in the host are dropped. Hrefs with a scheme are left unchanged,
    as are all hrefs if the page URL has no scheme.
    """
    scheme, authority, path, query = (
        regexp_extract(page_url, _BASE_PARTS, group) for group in range(1, 5)
    )
    base_parts = struct(
        lower(scheme).alias("scheme"),
        authority.alias("authority"),
        path.alias("path"),
        query.alias("query"),
        when((path == "") & (authority != ""), "/")
        .otherwise(regexp_extract(path, "(?s)^.*/", 0))
        .alias("folder"),
    )
    valid = F.filter(
        hrefs,
        lambda href: ~(
            (href.contains("[") | href.contains("]")) & href.rlike(_UNMATCHED_BRACKET)
        ),
    )
    return bind(
        base_parts,
        lambda base: transform(valid, lambda href: _resolve_href(base, href)),
    )


def _resolve_href(base: Column, href: Column) -> Column:
    scheme = base["scheme"]
    authority = base["authority"]
    href_authority, href_path, suffix = (
        regexp_extract(href, _HREF_PARTS, group) for group in (1, 2, 3)
    )
    origin = when(href.startswith("//"), scheme).otherwise(concat(scheme, authority))
    base_dir = when(href.startswith("/"), "").otherwise(base["folder"])
    return (
        when(scheme.isNull() | (scheme == "") | href.rlike(f"^{_SCHEME}"), href)
        .when(
            href.startswith("#"),
            concat(scheme, authority, base["path"], base["query"], href),
        )
        .when(href.startswith("?"), concat(scheme, authority, base["path"], href))
        .when(
            ~concat(lit("/"), base_dir, href).contains("/."),
            concat(origin, base_dir, href),
        )
        .otherwise(
            concat(
                origin,
                href_authority,
                bind(concat(base_dir, href_path), _remove_dot_segments),
                suffix,
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    # A path ending in "." or ".." refers to a directory and keeps a trailing slash.
    normalized_path = regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/")
    segments = split(regexp_replace(normalized_path, "^/", ""), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    return concat(
        when(path.startswith("/"), "/").otherwise(""),
        array_join(resolved_segments, "/"),
    )
