"""Predefined queries that run the operators on a data directory. Each takes ``(spark, sf_dir)``.

``sf_dir`` contains a ``<name>.parquet`` for each table in ``TABLE_SCHEMAS``. Large operator outputs are returned
as SHA-256 digests, so results can be compared across runs or tools.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from crawlframe.llm.byte_bpe import Vocabulary, encode_and_decode
from crawlframe.llm.chat_format import ChatTemplate, format_conversations
from crawlframe.llm.crf import SpanTagger
from crawlframe.llm.decontamination import find_leaks
from crawlframe.llm.line_dedup import dedup_lines
from crawlframe.llm.quality_rules import apply_quality_rules
from crawlframe.llm.reply_trees import link_turns
from crawlframe.llm.secret_scan import BASE_KINDS, scan_secrets
from crawlframe.llm.simhash import simhash_groups
from crawlframe.llm.substring_dedup import dedup_passages
from crawlframe.llm.suffix_dedup import dedup_byte_strings
from crawlframe.llm.toxicity import fit_tagger, label_tokens, score_toxicity
from crawlframe.runtime import repartition_to_cores

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string, answer string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
FOLDS = 5


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the data are read as null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return repartition_to_cores(read_table(spark, sf_dir, "documents"))


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def train_toxicity(spark: SparkSession, sf_dir: str) -> SpanTagger:
    """Train a toxicity tagger on the labelled documents, excluding the holdout split."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_tagger(label_tokens(read_documents(spark, sf_dir), labels))


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations and add counts and digests of the turns and loss-span text parsed back from the output."""
    chats = format_conversations(link_turns(turns), template).withColumns(
        {
            "turns": template.read_turns(col("formatted")),
            "trained": concat_ws(
                "", template.read_masked(col("formatted"), col("loss_spans"))
            ),
        }
    )
    turn_strings = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return chats.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(concat_ws("", turn_strings), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "formatted",
        "loss_spans",
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report their spans and source ids."""
    return dedup_passages(
        read_documents(spark, sf_dir).select("doc_id", "text")
    ).select(
        "doc_id", "has_repeats", "n_removed", "n_reused", "source_ids", "spans", "text"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line and report per-document counts."""
    return dedup_lines(read_documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", "n_similar", "n_links", "text"
    )


def repeated_byte_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's coverage by duplicate 400-byte substrings and the digest of the remaining bytes."""
    return dedup_byte_strings(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and holdout flag."""
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    scored = score_toxicity(documents, train_toxicity(spark, sf_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it leaks."""
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    return find_leaks(documents, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id", "contaminated", "leaks"
    )


def byte_bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_and_decode(
        read_documents(spark, sf_dir).select("doc_id", "text"), read_vocabulary()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and ``kept`` flag."""
    return apply_quality_rules(read_documents(spark, sf_dir)).drop("text")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash_groups(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's strong match counts by kind, their span digest, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
