"""Readers for the static stop word and host suffix lists used as set lookups in column expressions."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

from crawlframe import schemas
from crawlframe.functions.text import WordLists
from crawlframe.runtime import collect_bounded
from crawlframe.sources.datasets import read_dataset

# Ten times the size of the Public Suffix List, and several times the stop word count of all major languages.
MAX_LIST_ENTRIES = 100_000

# Languages with a stop word list bundled in Spark, keyed by ISO 639-1 code.
BUNDLED_LANGUAGES = {
    "da": "danish",
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fi": "finnish",
    "fr": "french",
    "hu": "hungarian",
    "it": "italian",
    "nl": "dutch",
    "no": "norwegian",
    "pt": "portuguese",
    "ru": "russian",
    "sv": "swedish",
    "tr": "turkish",
}


def read_stop_words(spark: SparkSession, path: str | None = None) -> WordLists:
    """Read stop words by language from a Parquet table of ``lang`` and ``word``, defaulting to Spark's lists."""
    if path is None:
        return {
            code: StopWordsRemover.loadDefaultStopWords(name)
            for code, name in BUNDLED_LANGUAGES.items()
        }
    stop_words_df = read_dataset(spark, path, schemas.STOP_WORDS).dropna()
    words_by_lang: dict[str, set[str]] = {}
    for lang, word in collect_bounded(stop_words_df, MAX_LIST_ENTRIES, "stop words"):
        words_by_lang.setdefault(lang, set()).add(word.lower())
    return {lang: sorted(words) for lang, words in words_by_lang.items()}


def read_host_suffixes(spark: SparkSession, path: str | None = None) -> list[str]:
    """Read public suffixes from a Parquet table, or return an empty list if no path is given."""
    if path is None:
        return []
    suffixes_df = read_dataset(spark, path, schemas.HOST_SUFFIXES).dropna()
    return sorted(
        row.suffix
        for row in collect_bounded(suffixes_df, MAX_LIST_ENTRIES, "host suffixes")
    )
