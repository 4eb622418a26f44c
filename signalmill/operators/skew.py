"""Joins and running totals that stay parallel when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from signalmill.scratch import materialize

RANGE_BUCKET = "_slice"
_SALT = "_salt"


def join_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per ``key``.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
    An aggregate on the join key is already partitioned by it, so an extra shuffle is forced. If the next step
    groups by the same key, use :func:`look_up`, since Spark skips skew handling that would add another shuffle.
    """
    return df.join(totals.repartition(xxhash64(key)), key, how)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, salting by ``spread_by`` to spread keys over all tasks.

    Lookup rows are replicated only for the salt values that occur, so rare keys need no extra copies. This does
    not rely on AQE. ``df`` is read twice, the first time only for its keys.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(_SALT, pmod(xxhash64(spread_by), lit(num_partitions)))
    replicated_lookup = (
        salted.select(*join_keys, _SALT).distinct().join(lookup_df, join_keys)
    )
    return salted.join(replicated_lookup, [*join_keys, _SALT], how).drop(_SALT)


def with_range_bucket(df: DataFrame, *order: str | Column) -> DataFrame:
    """Add ``RANGE_BUCKET``, an id that is non-decreasing in ``order``. Buckets are similarly sized despite key skew.

    Range boundaries come from sampling, which scans ``df`` an extra time. Materialize the result before reusing it.
    """
    return df.repartitionByRange(*order).withColumn(RANGE_BUCKET, spark_partition_id())


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    group: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Add the cumulative sum of ``value`` per group, including the current row. A value of 1 gives row numbers.

    A large group spans many range buckets. Each is summed independently, and only the bucket totals are
    combined across the group. The ``group`` columns must not be null.
    """
    bucketed = materialize(with_range_bucket(df, *group, *order))
    window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = F.sum("_slice_total").over(
        window.partitionBy(*group).orderBy(RANGE_BUCKET)
    ) - col("_slice_total")
    bucket_offsets = (
        bucketed.groupBy(*group, RANGE_BUCKET)
        .agg(F.sum(value).alias("_slice_total"))
        .select(*group, RANGE_BUCKET, offset.alias("_earlier"))
    )
    running_total = col("_earlier") + F.sum(value).over(
        window.partitionBy(*group, RANGE_BUCKET).orderBy(*order)
    )
    return bucketed.join(bucket_offsets, [*group, RANGE_BUCKET]).select(
        *df.columns, running_total.alias(output_col)
    )
