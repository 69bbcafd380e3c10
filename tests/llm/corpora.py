"""Small test corpora and helpers. All text defined here is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, read_table_rows

Document = tuple[int | None, str | None]

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_NAMES = """
    doc version position line lines words spans score predicted kept host count start end first fingerprint component
    leaks contaminated n_tokens n_removed n_links signature piece content matches document finding odd.name
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words. Texts from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvéü", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n\r\x0b "),
    (9004, "one"),
    (
        9005,
        "日本語のテキスト 😀😀 \u00a0 İstanbul ß \x00 \ufeff e\u0301\r\nsecond line\u2028",
    ),
    (9006, generate_text(9006, 120)),
    (9006, generate_text(9006, 120)),
    (9007, generate_text(9007, 90)),
    (9007, generate_text(9008, 90)),
    (None, generate_text(9009, 80)),
    (None, None),
    (-5, "\n".join(generate_text(10_000 + line, 30) for line in range(1_500))),
]


def load_sample_documents(sample_dir: str, limit: int | None = None) -> list[Document]:
    """Load the sample documents, or only the first ``limit`` if given."""
    return [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_dir, "documents")[:limit]
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with an extra column for each of ``CLASHING_NAMES``."""
    return (
        create_df(spark, rows, schema)
        .repartition(3)
        .select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))
    )


def deduplicate_and_sort(rows: Iterable[Document]) -> list[tuple[int | None, str]]:
    """Deduplicate documents and sort them by ID, nulls last."""
    distinct = dict.fromkeys((doc_id, text or "") for doc_id, text in rows)
    return sorted(distinct, key=lambda row: (row[0] is None, row[0] or 0))


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def find_runs(mask: Iterable[bool]) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each maximal run of true values."""
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]
