"""Bloom-style prefilters that keep non-matching rows out of a join's shuffle.

Keys are hashed into a bit set of bounded size, which can be broadcast regardless of key count. False positives
are possible, so an exact join must follow. Null is treated as a distinct key value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from signalmill.functions.syntax import identifier
from signalmill.operators.bit_sets import WORDS_AT_ONCE, build_bit_set, join_bit_set

_HASH_VALUES = 64 * WORDS_AT_ONCE


def split_by_keys(
    df: DataFrame, keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys`` and definite non-matches."""
    if df.select(*key).dtypes != keys.select(*key).dtypes:
        # A join treats 1, 1L and '1' as equal, but their hashes differ.
        return df, df.limit(0)
    hash_expr = f"pmod(xxhash64({', '.join(map(identifier, key))}), {_HASH_VALUES})"
    bit_set = build_bit_set(keys, hash_expr)
    return join_bit_set(df, bit_set, hash_expr, "left_semi"), join_bit_set(
        df, bit_set, hash_expr, "left_anti"
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys``, plus possible false positives."""
    return split_by_keys(df, keys, key)[0]


def sparse_left_join(df: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join wide rows with a low match rate, shuffling only candidate matches. Both sides are read twice."""
    candidates, unmatched = split_by_keys(df, table, key)
    return candidates.join(table.hint("merge"), list(key), "left").unionByName(
        unmatched, allowMissingColumns=True
    )
