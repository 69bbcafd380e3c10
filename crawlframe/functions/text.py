"""Text expressions: tokenization, stop word filtering and language detection."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
)

from crawlframe.functions.expressions import bind, array_argmax

UNDETERMINED = "und"

WordLists = Mapping[str, Collection[str]]
"""Lowercase stop words keyed by language code."""


def get_distinct_words(word_lists: WordLists) -> list[str]:
    """Return the sorted, distinct words across all languages."""
    return sorted(set().union(*word_lists.values()))


def tokenize(text: Column) -> Column:
    """Lowercase the text and extract tokens of two or more ASCII letters, digits or underscores."""
    return regexp_extract_all(lower(text), lit(r"\w{2,}"), 0)


def remove_words(tokens: Column, words: Collection[str]) -> Column:
    """Return the tokens that are not in ``words``, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(list(words)))


def keep_words(tokens: Column, words: Collection[str]) -> Column:
    """Return the tokens that are in ``words``, preserving order and duplicates."""
    return F.filter(tokens, lambda token: token.isin(list(words)))


def detect_language(text: Column, word_lists: WordLists) -> Column:
    """Return a struct of ``lang``, the language with the most stop word matches, and ``hits``, the match count.

    Ties go to the alphabetically first language code. Text with no matches is labelled ``und``.
    """
    lang_codes = sorted(word_lists)

    def count_hits(words: Column) -> Column:
        return array(
            lit(0), *(size(keep_words(words, word_lists[code])) for code in lang_codes)
        )

    def select_top_language(hits: Column) -> Column:
        lang = lit([UNDETERMINED, *lang_codes])[array_argmax(hits)]
        return struct(lang.alias("lang"), array_max(hits).alias("hits"))

    words = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
    return bind(
        bind(keep_words(words, get_distinct_words(word_lists)), count_hits),
        select_top_language,
    )
