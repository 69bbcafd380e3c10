"""Near-duplicate line removal by edit distance, using a partition-based similarity join (Li et al., 2011)."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_overlap,
    bit_count,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from crawlframe.functions.expressions import bind, evaluate_once, sum_or_zero
from crawlframe.llm.documents import (
    KEY,
    WORD_PATTERN,
    select_keyed_texts,
    array_or_empty,
    text_or_empty,
    join_results,
    join_texts,
)
from crawlframe.llm.edit_distance import is_within_edit_distance
from crawlframe.runtime import materialize, materialized

_PLACE = [*KEY, "position"]

# Larger segment sizes are rounded down to a multiple of this, so that most lines probe the index of a single size.
_SIZE_STEP = 4
_MAX_BUCKET_LINES = 8

# A substitution removes two bigrams and adds two.
_BIGRAMS_PER_EDIT = 4
_SKETCH_BITS = 63


def dedup_lines(documents: DataFrame, max_edits: int = 2) -> DataFrame:
    """Remove lines from each ``text`` that are within edit distance ``max_edits`` of an earlier line in the corpus.

    Lines are ordered by document id, then by position. An earlier line counts even if it is itself removed. There
    is no minimum length, so all lines of up to ``max_edits`` characters match each other. Blank lines are kept.
    Lines are identified by a 64-bit hash.

    Adds ``n_lines`` (non-blank lines), ``n_removed``, ``n_similar`` (removed lines with no earlier exact duplicate)
    and ``n_links`` (near-duplicate pairs between lines first seen in this document and other lines in the corpus).
    A document keeps its row even if all its lines are removed. Null text becomes empty, duplicate rows count as one
    document, and other columns are passed through. Long texts are not truncated, and empty input gives empty output.
    """
    annotated = join_results(documents, _select_lines_to_keep(documents, max_edits))
    return _rewritten(annotated.fillna(0, ["n_similar", "n_links"]))


@materialized
def _select_lines_to_keep(documents: DataFrame, max_edits: int) -> DataFrame:
    """Return the line positions to keep and near-duplicate counts for each document with a line's first occurrence."""
    lines = materialize(_get_distinct_lines(documents, max_edits))
    pairs = _find_near_duplicate_pairs(lines, documents, max_edits)

    members = pairs.select(
        posexplode(array("earlier", "later")).alias("is_later", "line")
    )
    stats = materialize(
        members.groupBy("line").agg(
            F.max("is_later").alias("is_similar"), count("*").alias("links")
        )
    )
    return (
        lines.join(stats, "line", "left")
        .groupBy(KEY)
        .agg(
            collect_list(when(~col("is_similar").eqNullSafe(1), col("position"))).alias(
                "_originals"
            ),
            sum_or_zero("is_similar").alias("n_similar"),
            sum_or_zero("links").alias("n_links"),
        )
    )


def _rewritten(documents: DataFrame) -> DataFrame:
    retained_positions = array_or_empty("_originals")

    def rebuild_text(lines: Column) -> Column:
        def build_result(blanks: Column) -> Column:
            retained = transform(
                sort_array(concat(retained_positions, blanks)),
                lambda position: lines[position],
            )
            return struct(
                concat_ws("\n", retained).alias("text"),
                (F.size(lines) - F.size(blanks)).alias("lines"),
            )

        return bind(
            F.filter(
                sequence(lit(0), F.size(lines) - 1),
                lambda i: ~lines[i].rlike(WORD_PATTERN),
            ),
            build_result,
        )

    rewritten = documents.withColumn(
        "_rewritten", bind(split(text_or_empty(), "\n"), rebuild_text)
    )
    n_lines = col("_rewritten.lines").cast("bigint")
    results = {
        "text": col("_rewritten.text"),
        "n_lines": n_lines,
        "n_removed": n_lines - F.size(retained_positions),
    }
    return rewritten.withColumns(results).drop("_originals", "_rewritten")


def _get_distinct_lines(documents: DataFrame, max_edits: int) -> DataFrame:
    """Return each distinct ``line`` hash with its first occurrence, ``length``, ``segments`` and extra ``probes``.

    By the pigeonhole principle, ``max_edits`` edits leave one of the shorter line's ``max_edits + 1`` segments
    unchanged, and some unchanged segment ``i`` has exactly ``i`` edits before it. This bounds its shift in the longer
    line. A line with fewer characters than segments has empty segments, which every line of similar length probes.
    """
    length = col("length")

    def get_segment_size(line_length: Column) -> Column:
        size = floor(greatest(line_length, lit(0)) / (max_edits + 1)).cast("int")
        return when(size < _SIZE_STEP, size).otherwise(size - size % _SIZE_STEP)

    def hash_segment(size: Column, segment_idx: int, shift: int = 0) -> Column:
        start = (
            length - size if segment_idx == max_edits else segment_idx * size + shift
        )
        return xxhash64(lit(segment_idx), substring("text", start + 1, size))

    def hash_segments(size: Column) -> list[Column]:
        return [hash_segment(size, i) for i in range(max_edits + 1)]

    def hash_shifted_segments(size: Column) -> list[Column]:
        shifts = {i: range(max(-i, i - max_edits), i + 1) for i in range(max_edits)}
        return [
            hash_segment(size, i, shift) for i in shifts for shift in shifts[i] if shift
        ]

    index_size = get_segment_size(length)
    shorter_size = get_segment_size(length - max_edits)
    probes = when(
        index_size == shorter_size, array(*hash_shifted_segments(index_size))
    ).otherwise(
        array(
            *hash_shifted_segments(index_size),
            *hash_segments(shorter_size),
            *hash_shifted_segments(shorter_size)
        )
    )
    metadata = struct(
        *_PLACE,
        length,
        array(*hash_segments(index_size)).alias("segments"),
        probes.alias("probes")
    )
    return (
        select_keyed_texts(documents)
        .select(*KEY, posexplode(split("text", "\n")).alias("position", "text"))
        .filter(col("text").rlike(WORD_PATTERN))
        .withColumn("length", F.length("text"))
        .select(xxhash64("text").alias("line"), metadata.alias("first"))
        .groupBy("line")
        .agg(F.min("first").alias("first"))
        .select("line", "first.*")
    )


def _find_near_duplicate_pairs(
    lines: DataFrame, documents: DataFrame, max_edits: int
) -> DataFrame:
    """Return all (``earlier``, ``later``) pairs of distinct lines within edit distance ``max_edits``."""
    buckets = posexplode(concat("segments", "probes")).alias("number", "bucket")
    entries = lines.select("line", "length", buckets)
    indexed = entries.filter(col("number") <= max_edits)
    hot_keys = materialize(
        indexed.groupBy("bucket")
        .count()
        .filter(col("count") > _MAX_BUCKET_LINES)
        .select("bucket")
    )
    pairs = materialize(
        _find_candidate_pairs(
            entries.join(hot_keys, "bucket", "left_anti").withColumn("sketch", lit(0)),
            max_edits,
        )
    )
    skewed_entries = materialize(entries.join(hot_keys, "bucket", "left_semi"))

    lookup_keys = pairs.select(explode(array("line", "other")).alias("line")).union(
        skewed_entries.select("line")
    )
    texts = materialize(
        _fetch_line_texts(
            lines.join(lookup_keys.distinct(), "line", "left_semi"), documents
        )
    )
    pairs = materialize(
        pairs.union(
            _find_candidate_pairs(
                _subdivided(skewed_entries, texts, max_edits), max_edits
            )
        ).distinct()
    )

    text_pairs = pairs.join(texts, "line").join(
        texts.toDF("other", "other_place", "other_text"), "other"
    )
    compared = text_pairs.withColumn(
        "is_link",
        evaluate_once(
            is_within_edit_distance(col("text"), col("other_text"), max_edits)
        ),
    )
    is_earlier = col("place") < col("other_place")
    ordered_pair = when(is_earlier, array("line", "other")).otherwise(
        array("other", "line")
    )
    return compared.filter("is_link").select(
        ordered_pair[0].alias("earlier"), ordered_pair[1].alias("later")
    )


def _find_candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Pair each ``line`` with ``other`` lines of equal or shorter length that have a segment in one of its buckets."""
    index = entries.filter(col("number") <= max_edits).select(
        "bucket", "line", "length", "sketch"
    )
    length_diff = col("length") - col("other_length")
    is_shorter = length_diff.between(1, max_edits) | (
        (length_diff == 0) & (col("line") > col("other"))
    )
    is_similar = (
        bit_count(col("sketch").bitwiseXOR(col("other_sketch")))
        <= _BIGRAMS_PER_EDIT * max_edits
    )
    candidates = entries.join(
        index.toDF("bucket", "other", "other_length", "other_sketch"), "bucket"
    )
    return candidates.filter(is_shorter & is_similar).select("line", "other")


def _subdivided(crowd: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Split skewed buckets, typically caused by templated lines, without losing any near-duplicate pair.

    Characters are partitioned into ``2 * max_edits + 2`` classes. An edit affects at most two, so near duplicates have
    identical character subsequences in at least two classes. Each pair of classes defines a sub-bucket, to which a line
    is assigned only if neither subsequence is unique to it; most template variants get few or none. Remaining
    candidates are filtered by their ``sketch``, in which every bigram flips one bit.
    """
    n_classes = 2 * max_edits + 2

    def hash_class_pair(pair_idx: int, class_pair: tuple[int, int]) -> Column:
        is_shared = ~arrays_overlap(array_or_empty("lone"), lit(list(class_pair)))
        return when(
            is_shared,
            xxhash64(lit(pair_idx), *(col("sequences")[i] for i in class_pair)),
        )

    def build_signature(codes: Column) -> Column:
        class_ids = lit(list(range(n_classes)))
        sequences = transform(
            class_ids, lambda i: xxhash64(F.filter(codes, lambda c: c % n_classes == i))
        )
        bits = lit([1 << bit for bit in range(_SKETCH_BITS)])
        masks = transform(
            codes,
            lambda code, i: bits[pmod(F.hash(code, get(codes, i + 1)), _SKETCH_BITS)],
        )
        sketch = aggregate(
            masks, lit(0).cast("bigint"), lambda acc, mask: acc.bitwiseXOR(mask)
        )
        return array(struct(sequences.alias("sequences"), sketch.alias("sketch")))

    codes = transform(split("text", ""), lambda character: F.ascii(character))
    signatures = materialize(
        texts.join(crowd, "line", "left_semi").select(
            "line", inline(bind(codes, build_signature))
        )
    )
    exploded = signatures.select(
        "line", posexplode("sequences").alias("class", "sequence")
    )
    line_counts = exploded.groupBy("class", "sequence").agg(
        count("*").alias("lines"), F.min("line").alias("line")
    )
    singletons = (
        line_counts.filter("lines = 1")
        .groupBy("line")
        .agg(collect_list("class").alias("lone"))
    )
    subkeys = array_compact(
        array(
            *(
                hash_class_pair(*item)
                for item in enumerate(combinations(range(n_classes), 2))
            )
        )
    )
    keyed = materialize(
        signatures.join(singletons, "line", "left").select(
            "line", "sketch", subkeys.alias("marks")
        )
    )
    sub_buckets = crowd.join(keyed, "line").withColumn("mark", explode("marks"))
    return sub_buckets.withColumn("bucket", xxhash64("bucket", "mark")).select(
        *crowd.columns, "sketch"
    )


def _fetch_line_texts(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ``line`` hash, first occurrence (``place``) and ``text`` of the given distinct lines."""
    source_docs = join_texts(
        lines.groupBy(KEY).agg(collect_list("position").alias("positions")), documents
    )

    def extract_lines(texts: Column) -> Column:
        return transform(
            "positions", lambda i: struct(i.alias("position"), texts[i].alias("text"))
        )

    line_texts = source_docs.select(
        *KEY, inline(bind(split("text", "\n"), extract_lines))
    )
    return line_texts.select(
        xxhash64("text").alias("line"), struct(*_PLACE).alias("place"), "text"
    )
