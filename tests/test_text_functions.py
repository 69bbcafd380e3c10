"""Tests for timestamp validation, tokenization, language detection and boilerplate removal."""

import random
from itertools import accumulate, product

from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import col

from crawlframe.functions.boilerplate import BoilerplateRules
from crawlframe.functions.text import detect_language, tokenize, remove_words
from crawlframe.functions.timestamps import valid_timestamp
from crawlframe.queries.inputs import Tables
from crawlframe.sources.word_lists import read_stop_words
from tests import brute_force
from tests.odd_tables import TIMESTAMPS
from tests.support import evaluate_expression, create_df


def test_invalid_timestamps_become_null(spark):
    assert evaluate_expression(spark, valid_timestamp, TIMESTAMPS) == TIMESTAMPS[:5] + [
        None
    ] * (len(TIMESTAMPS) - 5)


def test_tokenize_extracts_ascii_words(spark):
    texts = ["Don't café für a_b 42 x naïve", "", None]
    assert evaluate_expression(spark, tokenize, texts) == [
        ["don", "caf", "a_b", "42", "na", "ve"],
        [],
        None,
    ]


def test_tokens_match_mllib_transformers(spark, sample_dir):
    pages_df = Tables(spark, sample_dir)["curated_pages"].dropna(subset="text")
    tokenized_df = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"\W", minTokenLength=2
    ).transform(pages_df)
    filtered_df = StopWordsRemover(inputCol="words", outputCol="kept").transform(
        tokenized_df
    )
    actual_tokens = remove_words(tokenize(col("text")), read_stop_words(spark)["en"])
    assert filtered_df.filter(actual_tokens != col("kept")).isEmpty()


def test_detect_language_breaks_ties_alphabetically(spark):
    stop_words = {"en": ["the", "in"], "de": ["über", "in"]}
    actual = evaluate_expression(
        spark,
        lambda text: detect_language(text, stop_words),
        ["In", "the IN-the", "ÜBER", "other 12", None],
    )
    assert actual == [("de", 1), ("en", 3), ("de", 1), ("und", 0), ("und", 0)]
    assert evaluate_expression(
        spark, lambda text: detect_language(text, {}), ["the"]
    ) == [("und", 0)]


def test_main_text_matches_brute_force_on_short_and_long_pages(spark):
    texts_by_class = {
        "good": ["the " * 60],
        "near": ["the " * 20, "the " * 33],
        "short": ["x", "x" * 65],
        "bad": ["©", "x" * 198, "x" * 199],
    }
    block_variants = [
        (block_class, text, heading)
        for block_class in texts_by_class
        for text in texts_by_class[block_class]
        for heading in (False, True)
    ]
    rng = random.Random(1)
    layouts = [
        (),
        *product(block_variants, repeat=3),
        *(rng.choices(block_variants, k=rng.randrange(4, 30)) for _ in range(3_000)),
    ]
    pages = [
        [
            {
                "block_class": block_class,
                "text": f"{text}{index:02d}",
                "heading": heading,
            }
            for index, (block_class, text, heading) in enumerate(layout)
        ]
        for layout in layouts
    ]

    def add_start_offsets(blocks: list[dict]) -> list[dict]:
        starts = accumulate((len(block["text"]) for block in blocks), initial=0)
        return [
            block | {"start": start, "link_chars": 0}
            for block, start in zip(blocks, starts)
        ]

    schema = "blocks array<struct<text: string, start: int, link_chars: int, heading: boolean>>"
    main_blocks_df = create_df(
        spark, [(add_start_offsets(page),) for page in pages], schema
    ).select(BoilerplateRules(["the"]).main_blocks(col("blocks")))
    assert [row[0] for row in main_blocks_df.collect()] == [
        brute_force.extract_main_text(page) for page in pages
    ]
