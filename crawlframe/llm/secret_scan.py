"""Credential detection in text, including multi-part credentials whose parts only count when they co-occur."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from crawlframe.functions.expressions import bind
from crawlframe.llm.documents import KEY, key_columns, array_or_empty, text_or_empty
from crawlframe.runtime import materialize


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of credential part. Matches are leftmost and non-overlapping."""

    kind: str
    role: str
    """``identifier``, ``secret`` or ``endpoint``."""
    pattern: str
    confirmation: str = ""
    """Secondary regex that must be found within a match for it to count."""
    is_weak: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_SECRET_NAME = "(?i)(?:password|passwd|secret|token|api_?key)"
_ACCOUNT_NAME = "(?i)(?:user(?:_?name)?|login|(?:client|account|key|app)_?s?id)"
_SCHEME = (
    r"(?:https?|s?ftp|ssh|s3|amqps?|rediss?|mysql|postgres(?:ql)?|mongodb(?:\+srv)?)"
)

RULES = (
    Rule(
        "assign",
        "secret",
        f"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE}+",
        f"^{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE}{{6}}",
    ),
    Rule("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "secret", "[0-9a-f]{24,}"),
    Rule(
        "account",
        "identifier",
        rf"{_ACCOUNT_NAME}{_ASSIGNMENT_OPERATOR}[\w.@-]{{3,}}",
        is_weak=True,
    ),
    Rule("session", "identifier", "ASIA[A-Z0-9]{16,}", is_weak=True),
    Rule(
        "phrase",
        "secret",
        rf"""(?i)(?:pwd|pass(?:phrase|code)?){_ASSIGNMENT_OPERATOR}[^\s"';,]{{4,}}""",
        is_weak=True,
    ),
    Rule(
        "opaque",
        "secret",
        "[A-Za-z0-9+/_-]{32,}={0,2}",
        "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        is_weak=True,
    ),
    Rule("url", "endpoint", rf"{_SCHEME}://[\w.:@%-]*\w", is_weak=True),
    Rule(
        "server",
        "endpoint",
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[\w-]+\.[\w.:-]*\w",
        is_weak=True,
    ),
)

BASE_KINDS = [rule.kind for rule in RULES if not rule.is_weak]

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"

_SCOPE_BREAK = Rule("blank line", "break", r"\n[\x20\t\r]*\n")


def scan_secrets(
    documents: DataFrame, reach: int = 256, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans``: the ``kind``, ``start`` and ``end`` of its credential parts.

    Strong matches are always reported. A weak match requires a complementary part in the same paragraph, within
    ``reach`` characters: a secret requires an identifier or an endpoint, and either of those requires a secret.

    Offsets are 0-based code point positions with exclusive ends. Spans are sorted by start, with ties broken by the
    order of ``rules``. Null or empty text has no spans, duplicate rows get identical spans, and other columns are
    dropped. Long texts are not truncated, and empty input gives empty output.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    rules = (*rules, _SCOPE_BREAK)
    matches = concat(
        *(
            _find_matches(text_or_empty(), rule, rule_idx)
            for rule_idx, rule in enumerate(rules)
        )
    )
    scanned = materialize(
        documents.select("doc_id", *key_columns(), matches.alias("matches"))
    )

    candidates = _locate_candidates(scanned, rules)
    findings = candidates.filter(~col("is_weak")).unionByName(
        _find_paired_weak_parts(candidates, reach)
    )
    sorted_spans = sort_array(collect_set(struct("start", "rule", "end")))
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sorted_spans, lambda span: struct(kinds[span.rule], span.start, span.end)
    ).cast(SPANS_SCHEMA)
    spans_by_doc = findings.groupBy(KEY).agg(spans.alias("spans"))
    return scanned.join(spans_by_doc, KEY, "left").select(
        "doc_id", array_or_empty("spans").alias("spans")
    )


def _find_matches(text: Column, rule: Rule, rule_idx: int) -> Column:
    """Find a rule's matches. Spark doesn't expose their offsets, so record match and gap lengths to derive them."""

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, i: struct(
                lit(rule_idx).alias("rule"),
                i.alias("number"),
                length(gaps[i]).alias("gap"),
                length(match).alias("length"),
                match.rlike(rule.confirmation).alias("is_confirmed"),
            ),
        )

    def build_if_matched(matches: Column) -> Column:
        match_structs = bind(
            split(text, rule.pattern), lambda gaps: build_match_structs(matches, gaps)
        )
        return when(size(matches) > 0, match_structs).otherwise(array())

    return bind(regexp_extract_all(text, lit(rule.pattern), 0), build_if_matched)


def _locate_candidates(scanned: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Return one row per candidate, with its offsets and its paragraph index as ``scope``."""
    matches = (
        scanned.filter(size("matches") > 0)
        .dropDuplicates(KEY)
        .select(*KEY, inline("matches"))
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy(*KEY, "rule").orderBy("number")
    )
    role = lit([rule.role for rule in rules])[col("rule")]
    scope = count_if(role == _SCOPE_BREAK.role).over(
        Window.partitionBy(*KEY).orderBy("end")
    )
    with_offsets = matches.withColumn("end", end.cast("int")).withColumn("scope", scope)
    return with_offsets.filter(
        col("is_confirmed") & (role != _SCOPE_BREAK.role)
    ).select(
        *KEY,
        "scope",
        "rule",
        (col("end") - col("length")).alias("start"),
        "end",
        (role == "secret").alias("is_secret"),
        lit([rule.is_weak for rule in rules])[col("rule")].alias("is_weak"),
    )


def _find_paired_weak_parts(candidates: DataFrame, reach: int) -> DataFrame:
    """Return weak matches that have a complementary part nearby. The result may contain duplicates.

    Uses a range join on bins of ``reach`` characters. Matches overlapping a bin are aggregated to their bounding
    interval (hull), so a dense dump of keys cannot cause a join explosion. This is exact, because any gap inside a
    hull is narrower than the search interval around a weak match.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / reach), floor(end / reach)))

    bin_bounds = (
        candidates.withColumn("bin", explode_bins(col("start"), col("end")))
        .groupBy(*KEY, "scope", "bin", "is_secret")
        .agg(F.min("start").alias("hull_start"), F.max("end").alias("hull_end"))
    )
    lower_bound = col("start") - reach
    upper_bound = col("end") + reach
    weak_matches = candidates.filter("is_weak").withColumn(
        "bin", explode_bins(lower_bound, upper_bound)
    )
    join_conditions = [
        *(
            col(f"part.{name}") == col(f"hull.{name}")
            for name in (*KEY, "scope", "bin")
        ),
        col("part.is_secret") != col("hull.is_secret"),
        col("hull_start") <= upper_bound,
        col("hull_end") >= lower_bound,
    ]
    return (
        weak_matches.alias("part")
        .join(bin_bounds.alias("hull"), join_conditions, "left_semi")
        .drop("bin")
    )
