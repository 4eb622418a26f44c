"""Integer bit sets stored as one 64-bit word per row, used to filter wide rows without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum number of bit set words (rows) per broadcast.
WORDS_AT_ONCE = 2**20


def build_bit_set(
    df: DataFrame, value_expr: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a bit set per ``group_cols`` group from the SQL expression ``value_expr``, which must be non-negative."""
    grouped = df.groupBy(*group_cols, expr(f"({value_expr}) DIV 64").alias("_word"))
    return grouped.agg(expr(f"bit_or({_bit_mask(value_expr)})").alias("_bits"))


def join_bit_set(
    df: DataFrame,
    bits: DataFrame,
    value_expr: str,
    how: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose ``value_expr`` is (``left_semi``) or is not (``left_anti``) in the broadcast bit set."""
    aliases = {column: f"_set_{column}" for column in group_cols}
    conditions = [f"{column} = {alias}" for column, alias in aliases.items()]
    conditions += [
        f"({value_expr}) DIV 64 = _word",
        f"({_bit_mask(value_expr)} & _bits) != 0",
    ]
    return df.join(
        broadcast(bits.withColumnsRenamed(aliases)), expr(" AND ".join(conditions)), how
    )


def _bit_mask(value_expr: str) -> str:
    return f"shiftleft(1L, int(({value_expr}) % 64))"
