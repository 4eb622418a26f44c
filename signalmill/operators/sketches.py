"""Approximate aggregations using bounded-size sketches, for metrics that don't need to be exact."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
)

from signalmill.operators.audiences import WINDOW_TOTAL_COLUMNS

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets are stored almost exactly, in a few bytes.
_REGISTER_BITS = 14

# Limits a percentile's rank error to 1 in 10,000 rows.
_PERCENTILE_ACCURACY = 10_000


def build_daily_reach_sketches(fact: DataFrame) -> DataFrame:
    """Return the ``events`` count and a mergeable HyperLogLog sketch of ``users`` per repository and date."""
    return fact.groupBy("repo_id", "event_date").agg(
        F.sum("events_count").alias("events"),
        hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"),
    )


def estimate_repo_reach(daily_sketches: DataFrame) -> DataFrame:
    """Return event counts and estimated distinct users per repository, for each month and for ``all`` time."""
    month_expr = "format_string('%04d-%02d', year(event_date), month(event_date))"
    return (
        daily_sketches.selectExpr("*", f"explode(array({month_expr}, 'all')) AS period")
        .groupBy("repo_id", "period")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_score_quantiles(
    totals: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each per-user window total. Empty input produces no rows."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = [
        struct(
            lit(measure).alias("measure"),
            percentile_approx(measure, fractions, _PERCENTILE_ACCURACY).alias("values"),
        )
        for measure in WINDOW_TOTAL_COLUMNS.values()
    ]
    return (
        totals.agg(count("*").alias("users"), array(*estimates).alias("estimates"))
        .select("users", inline("estimates"))
        .select(
            "measure", "users", posexplode("values").alias("position", "approx_value")
        )
        .select(
            "measure",
            get(lit(list(percentiles)), "position").alias("percentile"),
            "users",
            "approx_value",
        )
    )


def find_heavy_users(
    staged: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find heavy hitters, the users with at least ``min_share`` of all user events, without shuffling by user.

    ``approx_events`` comes from a frequent-items sketch. It never underestimates, and overestimates by at most
    ``max_error`` of all events, so there are no false negatives and any false positives are near the threshold.
    """
    # The sketch's error is at most 3.5 / max_items of the total event count.
    max_items = math.ceil(3.5 / max_error)
    fan_in = staged.sparkSession.sparkContext.defaultParallelism
    return (
        staged.dropna(subset="user_id")
        .groupBy(pmod(spark_partition_id(), lit(fan_in)))
        .agg(
            count("*").alias("events"),
            expr(f"approx_top_k_accumulate(user_id, {max_items}) AS sketch"),
        )
        # Combining sketches fails on empty input. Unlike a global aggregate, a constant key then produces no row.
        .groupBy(lit(True))
        .agg(
            F.sum("events").alias("total_events"),
            expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items})) AS (user_id, approx_events)",
            "total_events",
        )
        .filter(col("approx_events") / col("total_events") >= min_share)
    )
