"""Detect and mask credentials in text using only DataFrame functions.

Three fixed rules match common formats, and their findings are always reported. Keys in other formats are
detected by testing every long token for randomness.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    arrays_zip,
    col,
    concat,
    decode,
    encode,
    expr,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from signalmill.llm.documents import sanitise_text, prepare_texts
from signalmill.llm.randomness import filter_random_tokens
from signalmill.scratch import spool

RANDOM = "random"
FALSE_DISCOVERY_RATE = 0.01

_TEXT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SecretRule:
    """A regex that ends in its only capture group, the secret. Secrets shorter than ``shortest`` are dropped."""

    kind: str
    pattern: str
    shortest: int = 0


# Password and token assignments, cloud access key ids and hex strings, then candidates for the randomness tests.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{14,})"),
    SecretRule("hex", r"([0-9a-f]{16,})"),
    SecretRule(RANDOM, r"(?<!\p{Alnum})(\p{Alnum}{20,})"),
    SecretRule(RANDOM, r"(?<![\w+/-])([\w+/-]{20,})"),
)


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the secret ``spans`` for every row, including duplicates.

    A span has ``kind``, ``start`` and an exclusive ``end``, in code points. Spans are sorted by start and then
    in ``RULES`` order. Only spans from different rules can overlap. A null or empty text has no spans.

    By default a span covers only the secret. With ``whole_matches`` it covers the full regex match, so an
    assignment's span starts at the keyword.
    """
    span_length = "matched" if whole_matches else "length(token)"
    scanned = spool(_with_matches(prepare_texts(docs)))
    end_offset = F.sum("advance").over(
        Window.partitionBy(*_TEXT_KEY, "rule_no").orderBy("place")
    )
    matches = (
        scanned.filter("size(matches) > 0")
        .dropDuplicates(_TEXT_KEY)
        .selectExpr(*_TEXT_KEY, "inline(matches)")
        .withColumn("end", end_offset)
        .filter("length(token) >= shortest")
        .selectExpr(
            *_TEXT_KEY,
            "rule_no",
            "kind",
            "token",
            f"end - {span_length} AS start",
            "end",
        )
    )
    random_matches = filter_random_tokens(
        matches.filter(col("kind") == RANDOM), false_discovery_rate
    )

    # Both token patterns may match the same span, so they share a rule number to let collect_set deduplicate them.
    sorted_spans = "sort_array(collect_set(struct(start, rule_no, end, kind)))"
    spans = (
        matches.filter(col("kind") != RANDOM)
        .unionByName(random_matches.withColumn("rule_no", lit(len(RULES))))
        .groupBy(_TEXT_KEY)
        .agg(
            expr(
                f"transform({sorted_spans}, s -> struct(s.kind, s.start, s.end)) AS spans"
            )
        )
    )
    return (
        scanned.select(_TEXT_KEY)
        .join(spans, _TEXT_KEY, "left")
        .withColumn("spans", expr("coalesce(spans, array())"))
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping or adjacent spans.

    Other columns and texts without secrets, including null texts, are unchanged.
    """
    findings = (
        scan_secrets(docs, false_discovery_rate)
        .filter("size(spans) > 0")
        .dropDuplicates(_TEXT_KEY)
    )
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        struct("*").alias("doc"),
        "doc_id",
        xxhash64(sanitise_text(col("text"))).alias("text_hash"),
    )
    text, spans = col("doc.text"), col("spans")
    masked = when(spans.isNull(), text).otherwise(
        _mask_spans(sanitise_text(text), spans, mask)
    )
    return (
        keyed_docs.join(findings, _TEXT_KEY, "left")
        .select(col("doc").withField("text", masked).alias("doc"))
        .select("doc.*")
    )


def _with_matches(texts: DataFrame) -> DataFrame:
    """Extract ``matches`` per text. Spark regexes return no offsets, so each end is relative to the previous one."""
    match_columns = {
        f"whole_{i}": regexp_extract_all("text", lit(rule.pattern), 0)
        for i, rule in enumerate(RULES)
    }

    def extract_matches(rule_no: int, rule: SecretRule) -> Column:
        full_matches = col(f"whole_{rule_no}")
        parts = arrays_zip(
            F.slice(split("text", rule.pattern), 1, size(full_matches)).alias("gap"),
            full_matches.alias("whole"),
            regexp_extract_all("text", lit(rule.pattern), 1).alias("token"),
        )

        def build_match_struct(part: Column, index: Column) -> Column:
            return struct(
                lit(rule_no).alias("rule_no"),
                lit(rule.kind).alias("kind"),
                lit(rule.shortest).alias("shortest"),
                index.alias("place"),
                (length(part["gap"]) + length(part["whole"])).alias("advance"),
                length(part["whole"]).alias("matched"),
                part["token"].alias("token"),
            )

        return when(
            size(full_matches) > 0, transform(parts, build_match_struct)
        ).otherwise(array())

    all_matches = concat(
        *(extract_matches(rule_no, rule) for rule_no, rule in enumerate(RULES))
    )
    return texts.withColumns(match_columns).select(
        *_TEXT_KEY, all_matches.alias("matches")
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the gaps between spans with ``mask``. Sorting starts and ends separately handles overlapping spans."""
    # UTF-32 has a fixed four bytes per code point, so each slice takes constant time regardless of text length.
    utf32_text = encode(text, "UTF-32")
    bom = lit(bytes.fromhex("0000feff"))
    gaps = arrays_zip(
        array_prepend(array_sort(spans["end"]), 0).alias("first"),
        array_append(spans["start"], length(text).cast("long")).alias("beyond"),
    )
    unmasked_gaps = F.filter(
        gaps,
        lambda gap, i: (gap["first"] < gap["beyond"]) | (i == 0) | (i == size(spans)),
    )

    def join_gaps(encoded: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = substr(
                encoded, 4 * gap["first"] + 1, 4 * (gap["beyond"] - gap["first"])
            )
            return decode(concat(bom, gap_bytes), "UTF-32")

        return array_join(transform(unmasked_gaps, extract_gap), mask)

    # Bind the text to a lambda argument so that it is encoded once rather than once per gap.
    return transform(array(utf32_text), join_gaps)[0]
