"""Test the secret scanner against a Python regex reference. All credentials in this file are fake."""

import hashlib
import random
import re

from crawlframe.llm.queries import secret_spans
from crawlframe.llm.secret_scan import RULES, scan_secrets
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, assert_rows_equal, documents
from tests.support import read_table_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUpKey0/" * 4

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_high_confidence_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def find_all_spans(text: str, max_gap: int) -> list[tuple]:
    is_secret = {rule.kind: rule.role == "secret" for rule in RULES}
    low_confidence_spans = [
        (rule.kind, *match.span())
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.is_weak and re.search(rule.confirmation, match[0])
    ]

    def is_credential_pair(span: tuple, other: tuple) -> bool:
        gap = text[min(span[2], other[2]) : max(span[1], other[1])]
        return (
            is_secret[span[0]] != is_secret[other[0]]
            and len(gap) <= max_gap
            and not re.search(r"\n[ \t\r]*\n", gap)
        )

    high_confidence_spans = find_high_confidence_spans(text)
    paired_spans = [
        span
        for span in low_confidence_spans
        if any(
            is_credential_pair(span, other)
            for other in high_confidence_spans + low_confidence_spans
        )
    ]
    return sorted(high_confidence_spans + paired_spans, key=lambda span: span[1])


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    cases = {
        f"key {FAKE_SECRET_KEY}": [],
        f"😀 {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 256}{FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 257}{FAKE_SECRET_KEY}": ["access"],
        "user=nobody at https://db.example.invalid": [],
        "host=db.example.invalid; user=nobody; pwd=made-up": [
            "server",
            "account",
            "phrase",
        ],
        "https://api.example.invalid token: 'made.up'": ["url", "assign"],
    }
    actual = scan_secrets(documents(spark, enumerate(cases))).collect()
    assert {doc_id: [span.kind for span in spans] for doc_id, spans in actual} == dict(
        enumerate(cases.values())
    )


def test_spans_match_reference_on_random_input(spark):
    rng = random.Random(3)
    fragments = [
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:-1],
        FAKE_SECRET_KEY,
        "0a" * 12,
        "f" * 23,
        "abcde",
        "abcdef",
        "\n",
        "\n\n",
        "é😀",
        "=",
        "!" * 15,
    ]
    fragments += [
        "token=",
        "TOKEN : '",
        'Api_Key"=',
        "ſecret=",
        "passwd:",
        "user: nobody",
        "pwd=made-up",
        "ssh://a.test",
    ]
    fragments += [f"{fragment} " for fragment in fragments]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    rows = (
        list(enumerate(texts))
        + [(7, texts[7]), (7, texts[8]), (None, texts[9])]
        + EDGE_CASE_DOCUMENTS
    )
    rows.append((500, "0" * 300_000 + " token=" + "x" * 300_000))
    actual = scan_secrets(documents(spark, rows), reach=20).collect()
    assert_rows_equal(
        ((doc_id, list(map(tuple, spans))) for doc_id, spans in actual),
        ((doc_id, find_all_spans(text or "", 20)) for doc_id, text in rows),
    )


def test_secret_spans_match_reference_on_sample(spark, sample_dir):
    def serialize_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(row: dict) -> tuple:
        high_confidence_spans = find_high_confidence_spans(row["text"])
        counts = (
            sum(span[0] == kind for span in high_confidence_spans)
            for kind in ("assign", "access", "hex")
        )
        digest = hashlib.sha256(
            serialize_spans(high_confidence_spans).encode()
        ).hexdigest()
        return (
            row["doc_id"],
            *counts,
            digest,
            serialize_spans(find_all_spans(row["text"], 256)),
        )

    actual_df = secret_spans(spark, sample_dir)
    assert actual_df.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    assert_rows_equal(
        actual_df.collect(),
        map(build_expected_row, read_table_rows(sample_dir, "documents")),
    )
