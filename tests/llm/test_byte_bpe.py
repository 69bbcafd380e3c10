"""Test that the DataFrame BPE encoder matches tiktoken's token IDs and round-trips through decoding."""

import hashlib
import random
import string
import struct

import pytest
import tiktoken

from crawlframe.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from crawlframe.llm.queries import byte_bpe_digests, read_vocabulary
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, assert_rows_equal, documents
from tests.support import create_df, read_table_rows


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_vocabulary()


def build_tiktoken_encoder(vocabulary: Vocabulary):
    ranks = dict(
        zip(
            vocabulary.tokens["content"].to_pylist(),
            vocabulary.tokens["token"].to_pylist(),
        )
    )
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    texts = [
        "it's  we'LL 'tis <|endoftext|> 1234567 \x1c\x1d \x85 \u3000x \u180e\u200b  \n\n  end  ",
        " ".join(letter * 20_001 for letter in "aelox0.é"),
        "=" * 5_000 + " " * 999 + "ab" * 3_001,
        "".join(rng.choices("aeinrst", k=1_500)),
        "".join(
            chr(rng.choice([rng.randrange(0x800), rng.randrange(0x4E00, 0x9F00)]))
            for _ in range(3_000)
        ),
    ]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts))
    tiktoken_encode = build_tiktoken_encoder(vocabulary)
    actual = decode(encode(documents(spark, rows), vocabulary), vocabulary).collect()
    assert_rows_equal(
        (
            (row.doc_id, row.token_ids, bytes(row.decoded), row["odd.name"])
            for row in actual
        ),
        (
            (doc_id, tiktoken_encode(text or ""), (text or "").encode(), "odd.name")
            for doc_id, text in rows
        ),
    )


def test_very_long_words_match_tiktoken(spark, vocabulary):
    rng = random.Random(3)
    alphabets = [
        string.ascii_lowercase,
        string.ascii_letters,
        [chr(code) for code in range(0x4E00, 0x9F00)],
    ]
    rows = [
        (n, "".join(rng.choices(alphabet, k=30_000)))
        for n, alphabet in enumerate(alphabets)
    ]
    tiktoken_encode = build_tiktoken_encoder(vocabulary)
    actual = (
        encode(documents(spark, rows), vocabulary)
        .select("doc_id", "token_ids")
        .collect()
    )
    assert_rows_equal(
        actual, ((doc_id, tiktoken_encode(text)) for doc_id, text in rows)
    )


def test_shuffled_merge_ranks_match_tiktoken(spark):
    """With shuffled ranks, many merged tokens form a new pair with a lower rank than their own."""
    rng = random.Random(2)
    multibyte_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(90)}
    )
    rng.shuffle(multibyte_tokens)
    tokens = [bytes([byte]) for byte in range(256)] + multibyte_tokens
    shuffled_vocabulary = Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(tokens)}
    )
    rows = [
        (n, "".join(rng.choices(["a", "b", "ab", "aaa"], k=rng.randint(1, 70))))
        for n in range(600)
    ]
    rows += [(-n, (text[: n % 7 + 1] * 99)[: 70 + n]) for n, text in rows[:100]]
    tiktoken_encode = build_tiktoken_encoder(shuffled_vocabulary)
    actual = (
        encode(documents(spark, rows), shuffled_vocabulary)
        .select("doc_id", "token_ids")
        .collect()
    )
    assert_rows_equal(
        actual, ((doc_id, tiktoken_encode(text)) for doc_id, text in rows)
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    df = create_df(
        spark,
        [(1, None), (2, []), (3, [64, 10**6]), (4, [64, None])],
        "n int, token_ids array<int>",
    )
    assert dict(decode(df, vocabulary).select("n", "decoded").collect()) == {
        1: None,
        2: b"",
        3: None,
        4: None,
    }


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.from_ranks({b"a": 0})


def test_sample_digests_match_tiktoken(spark, sample_dir, vocabulary):
    def build_expected_row(row: dict) -> tuple:
        token_ids = tiktoken_encode(row["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), row["text"].encode()
        return (
            row["doc_id"],
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    tiktoken_encode = build_tiktoken_encoder(vocabulary)
    actual = byte_bpe_digests(spark, sample_dir)
    assert actual.dtypes[1:] == [
        ("n_tokens", "bigint"),
        ("ids_sha256", "string"),
        ("decoded_sha256", "string"),
    ]
    assert_rows_equal(
        actual.collect(),
        map(build_expected_row, read_table_rows(sample_dir, "documents")),
    )
