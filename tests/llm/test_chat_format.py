"""Test branch selection in reply trees and round-tripping of formatted chats. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from crawlframe.llm.chat_format import ChatTemplate, format_conversations
from crawlframe.llm.queries import chat_digests
from tests.llm.corpora import assert_rows_equal, documents, generate_text
from tests.support import create_df, read_table_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def test_turns_and_loss_text_round_trip(spark, sample_dir):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "<",
        "/s>",
        "<\\/s>",
        "$1",
        "\n",
        "😀",
        "\ufeff",
        "ok",
    ]
    rows = [tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")]
    rows += [
        (
            1000 + n % 7,
            n,
            rng.choice(["user", "assistant", "<|text|>"]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(150)
    ]
    rows += [
        (2000, 0, None, None),
        (2000, 1, "assistant", None),
        (2000, None, "user", "last"),
        (None, 0, "user", ""),
    ]
    rows += [(2001, 0, "user", text) for text in "baa"] + [
        (2002, 5, "assistant", generate_text(1, 50_000))
    ]

    def build_expected_row(conv_id: int | None) -> tuple:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest

    actual = chat_digests(documents(spark, rows, TURNS_SCHEMA)).collect()
    assert_rows_equal(
        (row[:5] for row in actual), map(build_expected_row, {row[0] for row in rows})
    )
    for row in actual:
        assert row.formatted_chars == len(row.formatted)
        control_counts = [row.formatted.count(control) for control in template.controls]
        assert control_counts == [1] + [row.n_turns] * 3 + [0] * len(template.reserved)


def test_top_branches_match_brute_force(spark):
    rng, template = random.Random(2), ChatTemplate()

    def generate_reply(n: int) -> tuple:
        return rng.choice([n - 1, rng.randrange(n)]) if n else None, rng.choice(
            [0, 1, 2, None]
        )

    trees = {
        conv_id: {n: generate_reply(n) for n in range(size)}
        for conv_id, size in enumerate([1, 2, 5, 30, 30, 60])
    }
    trees[6] = {0: (77, 1), 1: (0, 1), 2: (None, 1)}
    rows = [
        (c, n, parent, "user", str(n), score)
        for c, tree in trees.items()
        for n, (parent, score) in tree.items()
    ]
    cyclic_rows = [
        (*ids, "user", "", 9)
        for ids in [(6, 10, 11), (6, 11, 10), (6, 12, 11), (7, 0, 0)]
    ]
    rows += [*cyclic_rows, rows[4], (3, 1, None, "user", "outscored", -1)]

    expected = []
    for conv_id, tree in trees.items():
        paths = [
            [leaf] for leaf in tree.keys() - {parent for parent, _ in tree.values()}
        ]
        for path in paths:
            while tree[path[0]][0] in tree:
                path.insert(0, tree[path[0]][0])
        ranked = sorted(
            (
                -sum(tree[n][1] or 0 for n in path) / len(path),
                -len(path),
                path[-1],
                path,
            )
            for path in paths
        )
        for rank, (negated_score, *_, path) in enumerate(ranked[:3], 1):
            expected.append((conv_id, rank, abs(negated_score), list(map(str, path))))

    chats = format_conversations(
        create_df(spark, rows, MESSAGES_SCHEMA).withColumn("turn", lit("clash")),
        branches=3,
    )
    texts = template.read_turns(chats.formatted).text
    assert_rows_equal(
        chats.select("conv_id", "branch", "score", texts).collect(), expected
    )


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(end="\n")
