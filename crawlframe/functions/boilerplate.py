"""Boilerplate removal (Pomikálek, 2011), implemented as array expressions.

A page is an array of blocks with ``text``, ``start`` (the total length of all preceding blocks),
``link_chars`` and ``heading``. The rules depend only on a single page, so they are evaluated per row,
run in time linear in the page size and need no shuffle.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    lit,
    lower,
    lpad,
    repeat,
    rpad,
    rtrim,
    size,
    split,
    transform,
    when,
)

from crawlframe.functions.expressions import bind
from crawlframe.functions.text import keep_words


@dataclass(frozen=True)
class BoilerplateRules:
    """Stop words and thresholds for classifying text blocks as main content or boilerplate."""

    stop_words: Collection[str]
    max_link_share: float = 0.2
    short_chars: int = 70
    long_chars: int = 200
    near_stop_share: float = 0.30
    good_stop_share: float = 0.32
    heading_reach: int = 200

    def stop_share(self, text: Column) -> Column:
        """Return the fraction of a block's space-separated words that are stop words."""
        tokens = split(lower(text), " ")
        return bind(
            tokens, lambda words: size(keep_words(words, self.stop_words)) / size(words)
        )

    def block_class(self, block: Column, stop_word_density: Column) -> Column:
        """Return a block's context-free class: ``good``, ``bad``, ``near`` (near-good) or ``short`` (undecided)."""
        length = F.length(block["text"])

        def classify_by_density(density: Column) -> Column:
            is_good = (density >= self.good_stop_share) & (length > self.long_chars)
            return (
                when(is_good, "good")
                .when(density >= self.near_stop_share, "near")
                .otherwise("bad")
            )

        return (
            when(
                (block["link_chars"] / length > self.max_link_share)
                | block["text"].contains("©"),
                "bad",
            )
            .when(
                length < self.short_chars,
                when(block["link_chars"] > 0, "bad").otherwise("short"),
            )
            .otherwise(bind(stop_word_density, classify_by_density))
        )

    def main_blocks(self, blocks: Column) -> Column:
        """Return the text of each block classified as good after taking its neighbours into account.

        Internally, each class is encoded as its first letter.
        """
        codes = transform(
            blocks,
            lambda block: self.block_class(
                block, self.stop_share(block["text"])
            ).substr(1, 1),
        )
        return bind(codes, lambda classes: self._kept_texts(blocks, classes))

    def _kept_texts(self, blocks: Column, classes: Column) -> Column:
        """Apply context-sensitive classification and return the text of the good blocks.

        A heading shortly before a good block is promoted from short to near before the other blocks
        are resolved, and to good afterwards unless its context-free class is bad.
        """

        def promote_heading(code: Column, idx: Column) -> Column:
            return when(
                (code == "s") & self._leads_good_block(blocks, classes, idx), "n"
            ).otherwise(code)

        def is_main_content(resolved: Column, idx: Column) -> Column:
            return (resolved[idx] == "g") | (
                (classes[idx] != "b") & self._leads_good_block(blocks, resolved, idx)
            )

        return bind(
            _resolve_block_classes(transform(classes, promote_heading)),
            lambda resolved: F.filter(
                blocks["text"], lambda _, idx: is_main_content(resolved, idx)
            ),
        )

    def _leads_good_block(self, blocks: Column, classes: Column, idx: Column) -> Column:
        # Blocks are never empty, so the ``heading_reach`` character limit also bounds the number of blocks to scan.
        good_offset = array_position(
            F.slice(classes, idx + 2, self.heading_reach + 1), "g"
        )
        gap_chars = (
            blocks[idx + good_offset.cast("int")]["start"] - blocks[idx + 1]["start"]
        )
        return when(
            blocks[idx]["heading"] & (good_offset > 0), gap_chars <= self.heading_reach
        ).otherwise(False)


def _resolve_block_classes(classes: Column) -> Column:
    """Reclassify short and near-good blocks as good or bad, given the page's one-letter class codes.

    The page is split into segments at bad blocks. A segment with no good block becomes all bad. Any
    other segment becomes all good, except for its leading and trailing short blocks.
    """

    def resolve_segment(segment: Column) -> Column:
        length = F.length(segment)
        short = lit("s")
        bad = lit("b")
        good_run = repeat(
            lit("g"),
            when(segment.contains("g"), F.length(btrim(segment, short))).otherwise(0),
        )
        return rpad(lpad(good_run, F.length(rtrim(segment, short)), bad), length, bad)

    segments = split(array_join(classes, ""), "b")
    return split(array_join(transform(segments, resolve_segment), "b"), "")
