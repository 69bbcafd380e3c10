"""Extract titles, main text, links and language from archived or stored HTML.

A single Arrow stage fetches each page and parses it into title, blocks and hrefs. Spark expressions do
the rest in the same task, so only pointers are ever shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from crawlframe import schemas
from crawlframe.functions.boilerplate import BoilerplateRules
from crawlframe.functions.expressions import evaluate_once
from crawlframe.functions.markup import ParsedPage, decode_page
from crawlframe.functions.text import WordLists, detect_language
from crawlframe.functions.urls import resolve_links
from crawlframe.functions.warc import Response
from crawlframe.operators.arrow_stage import SizedRow, add_columns
from crawlframe.operators.records import decode_responses
from crawlframe.runtime import repartition_to_cores
from crawlframe.schemas import BOOLEAN, INT, STRING
from crawlframe.sources.archives import Archive

_BLOCK_SCHEMA = schemas.struct(text=STRING, start=INT, link_chars=INT, heading=BOOLEAN)
_PARSED_PAGE_SCHEMA = schemas.struct(
    title=STRING, blocks=ArrayType(_BLOCK_SCHEMA), hrefs=ArrayType(STRING)
)

# Spark can't prune columns through an Arrow stage, so callers specify the fields they need.
ALL_PARTS = tuple(_PARSED_PAGE_SCHEMA.names)


def parse_html(
    pages: DataFrame, html_col: str = "html", parts: Sequence[str] = ALL_PARTS
) -> DataFrame:
    """Replace an HTML column with the parsed fields listed in ``parts``. Null is treated as an empty page."""

    def parse_rows(rows: Iterable[tuple]) -> Iterator[SizedRow]:
        return (
            (len(html or ""), _extract_outline_fields(html or "", parts))
            for (html,) in rows
        )

    return add_columns(
        repartition_to_cores(pages),
        [html_col],
        _outline_schema(parts),
        parse_rows,
        drop=[html_col],
    )


def parse_captures(
    offsets: DataFrame,
    archive: Archive,
    partitions: int | None = None,
    parts: Sequence[str] = ALL_PARTS,
) -> DataFrame:
    """Decode each pointer's response and add the parsed fields in ``parts``, which are null if there is no body.

    Every non-empty body is parsed as HTML, regardless of status or content type.
    """

    def parse_body(response: Response) -> tuple:
        return _extract_outline_fields(
            decode_page(response.body, response.content_type), parts
        )

    return decode_responses(
        offsets, archive, partitions, _outline_schema(parts), parse_body
    )


def read_archived_pages(
    offsets: DataFrame, archive: Archive, parts: Sequence[str] = ALL_PARTS
) -> DataFrame:
    """Parse captures and keep only those with a non-empty body."""
    return parse_captures(offsets, archive, parts=parts).filter(col("body_bytes") > 0)


def explode_blocks(
    parsed_pages: DataFrame, rules: BoilerplateRules, *keys: str
) -> DataFrame:
    """Return one row per text block with its context-free class, for inspecting and tuning the rules."""
    block = col("block")
    blocks = parsed_pages.select(*keys, posexplode("blocks").alias("position", "block"))
    return blocks.withColumn("stop_share", rules.stop_share(block["text"])).select(
        *keys,
        "position",
        "block.text",
        "block.heading",
        "stop_share",
        rules.block_class(block, col("stop_share")).alias("block_class"),
    )


def with_main_text(parsed_pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Add ``text``, the non-boilerplate blocks joined by newlines, and their count, ``kept_blocks``."""
    with_main_blocks = parsed_pages.withColumn(
        "_kept", evaluate_once(rules.main_blocks(col("blocks")))
    )
    return with_main_blocks.withColumns(
        {"text": array_join("_kept", "\n"), "kept_blocks": size("_kept")}
    ).drop("_kept")


def with_outlinks(parsed_pages: DataFrame) -> DataFrame:
    """Add ``outlinks``, the page's links in document order, resolved against its ``url``."""
    return parsed_pages.withColumn("outlinks", resolve_links(col("url"), col("hrefs")))


def with_language(df: DataFrame, stop_words: WordLists) -> DataFrame:
    """Add ``lang``, the detected language of ``text``, and ``hits``, the stop-word matches it is based on."""
    labelled = df.withColumn("_language", detect_language(col("text"), stop_words))
    return labelled.withColumns(
        {"lang": col("_language.lang"), "hits": col("_language.hits")}
    ).drop("_language")


def curate_pages(
    offsets: DataFrame,
    archive: Archive,
    stop_words: WordLists,
    rules: BoilerplateRules | None = None,
    partitions: int | None = None,
    carry: Iterable[str] = (),
) -> DataFrame:
    """Return exactly one curated row per ``offsets`` row, passing through the input columns in ``carry``.

    Failed captures are retained with empty content and a message in ``parse_errors``. Main text
    extraction uses the English stop words unless ``rules`` is given.
    """
    captures = offsets.select(*schemas.OFFSETS.names, *archive.extra_columns, *carry)
    pages = parse_captures(captures, archive, partitions)
    pages = with_main_text(pages, rules or BoilerplateRules(stop_words.get("en", ())))
    pages = with_outlinks(with_language(pages, stop_words))
    curated_cols = {
        "lang": when(col("body_bytes") > 0, col("lang")),
        "title": coalesce("title", lit("")),
        "text": coalesce("text", lit("")),
        "outlinks": coalesce("outlinks", array()),
        "offset": col("warc_record_offset"),
        "length": col("warc_record_length"),
        "parse_errors": col("error"),
    }
    return pages.withColumns(curated_cols).select(*schemas.CURATED.names, *carry)


def _outline_schema(parts: Sequence[str]) -> StructType:
    return StructType([_PARSED_PAGE_SCHEMA[part] for part in parts])


def _extract_outline_fields(html: str, parts: Sequence[str]) -> tuple:
    parsed_page = ParsedPage(html)
    return tuple(getattr(parsed_page, part) for part in parts)
