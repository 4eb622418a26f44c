"""Randomness tests, written in Spark SQL, that distinguish generated keys from words and identifiers.

The null hypothesis is that a token is drawn uniformly from the narrowest alphabet that contains its symbols.
Words fail the tests because they favour certain symbols, mostly of one class, in a predictable order.
"""

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from signalmill.frames import with_chained_columns
from signalmill.scratch import spool

# Key alphabets, narrowest first, each given as a tuple of character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "hex-upper": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "base36-upper": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

# These letters make up over half of most words, but under a sixth of random mixed-case letters.
_COMMON_LETTERS = "aeinorst"

# P-values are binned on a log scale to keep the cutoff table small. Grade g means p <= 2 ** (-g / 4).
_GRADES_PER_HALVING = 4
_SMALLEST_P = 1e-30


def with_p_values(tokens: DataFrame) -> DataFrame:
    """Add the ``encoding`` of each ``token``, five tests' p-values, and their Simes combination ``p_value``.

    ``p_symbols`` and ``p_classes`` are chi-squared tests of uniformity, ``p_runs`` is a runs test on the
    lower and upper half of the alphabet, and ``p_serial`` is a serial correlation test. Tokens that
    match no encoding or have fewer than two symbols are dropped.

    These four often cannot distinguish a short key without digits from a mixed-case identifier, so ``p_letters``
    tests for an excess of the most common lowercase letters. It is null for tokens that contain a digit.
    """
    pair_indices = "sequence(1, n - 1)"
    column_exprs = [
        "length(token) AS n",
        "length(inferred.alphabet) AS k",
        "transform(split(token, ''), symbol -> instr(inferred.alphabet, symbol) - (k + 1) / 2) AS centred",
        _chi_squared_z("split(inferred.alphabet, '')") + " AS z_symbols",
        _chi_squared_z("inferred.classes") + " AS z_classes",
        f"size(filter({pair_indices}, i -> centred[i] * centred[i - 1] < 0)) AS changes",
        "greatest(abs(2D * changes - (n - 1)) - 1, 0) / sqrt(n - 1) AS z_runs",
        f"aggregate({pair_indices}, 0D, (sum, i) -> sum + centred[i] * centred[i - 1]) AS products",
        "abs(products) * 12 / (k * k - 1) / sqrt(n - 1) AS z_serial",
        _excess_z(_COMMON_LETTERS, f"(k - {len(digits)})") + " AS z_letters",
        f"{_normal_sf('z_symbols')} AS p_symbols",
        f"{_normal_sf('z_classes')} AS p_classes",
        f"2 * {_normal_sf('z_runs')} AS p_runs",
        f"2 * {_normal_sf('z_serial')} AS p_serial",
        f"if(token RLIKE '[0-9]', NULL, {_normal_sf('z_letters')}) AS p_letters",
        "array_sort(array_compact(array(p_symbols, p_classes, p_runs, p_serial, p_letters))) AS ranked",
        "array_min(transform(ranked, (p, i) -> size(ranked) * p / (i + 1))) AS p_value",
    ]
    testable_tokens = (
        tokens.filter("length(token) > 1")
        .withColumn("inferred", _narrowest_encoding())
        .filter("inferred IS NOT NULL")
    )
    return with_chained_columns(testable_tokens, column_exprs).select(
        *tokens.columns,
        "inferred.encoding",
        "p_symbols",
        "p_classes",
        "p_runs",
        "p_serial",
        "p_letters",
        "p_value",
    )


def filter_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Keep the rows whose ``token`` the tests do not reject as non-random.

    A discovery is a rejected token: the Benjamini-Hochberg procedure keeps the expected fraction of true keys
    among them within ``false_discovery_rate``. The tests gain power with length, so each encoding and power-of-two
    length band gets its own cutoff. Duplicate tokens count once.
    """
    binned = spool(
        with_p_values(tokens).selectExpr(
            *tokens.columns,
            "encoding",
            "floor(log2(length(token))) AS length_band",
            f"floor(-{_GRADES_PER_HALVING} * log2(greatest(p_value, {_SMALLEST_P}))) AS grade",
        )
    )
    group_keys = ["encoding", "length_band"]
    total = F.sum("tokens").over(Window.partitionBy(group_keys))
    rank = F.sum("tokens").over(Window.partitionBy(group_keys).orderBy(desc("grade")))
    is_significant = (
        F.pow(2, -col("grade") / _GRADES_PER_HALVING)
        <= false_discovery_rate * rank / total
    )
    cutoffs = (
        binned.groupBy(*group_keys, "grade")
        .agg(count_distinct(xxhash64("token")).alias("tokens"))
        .withColumn("qualifies", is_significant)
        .filter("qualifies")
        .groupBy(group_keys)
        .agg(F.min("grade").alias("cutoff"))
    )
    # The cutoffs are safe to broadcast: there are at most 31 length bands per encoding.
    return (
        binned.join(broadcast(cutoffs), group_keys, "left")
        .filter("cutoff IS NULL OR grade < cutoff")
        .select(tokens.columns)
    )


def _narrowest_encoding() -> Column:
    candidates = []
    for name, classes in ENCODINGS.items():
        alphabet = "".join(classes)
        is_match = ~col("token").rlike(f"[^{re.escape(alphabet)}]")
        if alphabet.islower() or alphabet.isupper():
            # Require a digit, because single-case letters alone suggest a word rather than a single-case encoding.
            is_match &= col("token").rlike("[0-9]")
        encoding_struct = struct(
            lit(name).alias("encoding"),
            lit(alphabet).alias("alphabet"),
            lit(list(classes)).alias("classes"),
        )
        candidates.append(when(is_match, encoding_struct))
    return coalesce(*candidates)


def _chi_squared_z(cells: str) -> str:
    """Build SQL for the chi-squared statistic over groups of symbols, as a z-score (Wilson and Hilferty)."""
    observed = "(n - length(translate(token, cell, '')))"
    expected = "(n / k * length(cell))"
    statistic = f"aggregate({cells}, 0D, (sum, cell) -> sum + pow({observed} - {expected}, 2) / {expected})"
    dof = f"(size({cells}) - 1)"
    return f"(cbrt({statistic} / {dof}) - 1 + 2 / (9 * {dof})) / sqrt(2 / (9 * {dof}))"


def _excess_z(symbols: str, alphabet_size: str) -> str:
    """Build SQL for the excess of ``symbols`` in an alphabet of ``alphabet_size``, as the signed root deviance."""
    observed = f"greatest(n - length(translate(token, '{symbols}', '')) - 0.5D, 0.01D)"
    expected = f"(n / {alphabet_size} * {len(symbols)})"
    terms = f"{observed} * ln({observed} / {expected}) + (n - {observed}) * ln((n - {observed}) / (n - {expected}))"
    return f"signum({observed} - {expected}) * sqrt(2 * abs({terms}))"


def _normal_sf(z: str) -> str:
    """Build SQL for the standard normal survival function, within 0.3% relative error (Borjesson and Sundberg)."""
    tail_prob = f"exp(-{z} * {z} / 2) / sqrt(2 * pi()) / (0.661 * abs({z}) + 0.339 * sqrt({z} * {z} + 5.51))"
    return f"if({z} >= 0, {tail_prob}, 1 - {tail_prob})"
