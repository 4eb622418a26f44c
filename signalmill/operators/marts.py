"""The star schema: three dimensions and a daily fact table, all built from enriched events.

Every table uses map-side partial aggregation, so a hot user or repository key reaches its
reducer as one row per map task.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

FACT_KEY = ["event_date", "user_id", "repo_id", "event_type"]
FACT_MEASURES = ["events_count", "meaningful_events_count", "engagement_score"]

_USER_TIMES = {
    "first_event_ts": (F.min, "event_ts"),
    "last_event_ts": (F.max, "event_ts"),
    "first_meaningful_event_ts": (F.min, "if(is_meaningful_action, event_ts, NULL)"),
    "last_meaningful_event_ts": (F.max, "if(is_meaningful_action, event_ts, NULL)"),
}


def aggregate_by_user(
    events: DataFrame, *group_cols: str, **measures: Column
) -> DataFrame:
    """Return the minimum login, first and last timestamps, and summed ``measures`` per user and ``group_cols``.

    Spark uses a sort-based aggregation for the minimum of a string. Pre-aggregating by login leaves few rows
    to sort, but a streaming query allows only one aggregation.
    """
    timestamp_aggs = (
        agg_func(F.expr(ts_expr)).alias(name)
        for name, (agg_func, ts_expr) in _USER_TIMES.items()
    )
    sum_aggs = (F.sum(measure).alias(name) for name, measure in measures.items())
    min_login = F.min("user_login").alias("user_login")
    if events.isStreaming:
        return events.groupBy(*group_cols, "user_id").agg(
            min_login, *timestamp_aggs, *sum_aggs
        )
    combiners = {
        name: agg_func for name, (agg_func, _) in _USER_TIMES.items()
    } | dict.fromkeys(measures, F.sum)
    return (
        events.groupBy(*group_cols, "user_id", "user_login")
        .agg(*timestamp_aggs, *sum_aggs)
        .groupBy(*group_cols, "user_id")
        .agg(
            min_login,
            *(combine(name).alias(name) for name, combine in combiners.items()),
        )
    )


def dim_users(events: DataFrame) -> DataFrame:
    """Return one row per user. A null ``user_id`` also gets a row, which the quality checks report."""
    return aggregate_by_user(events)


def dim_repos(events: DataFrame) -> DataFrame:
    """Return the distinct repository id and name pairs. A renamed repository has one row per name."""
    return events.select("repo_id", "repo_source").dropna().distinct()


def dim_event_types(events: DataFrame) -> DataFrame:
    """Return each observed event type with its meaningful-action flag and weight."""
    return (
        events.dropna(subset="event_type")
        .groupBy("event_type")
        .agg(
            bool_or("is_meaningful_action").alias("is_meaningful_action"),
            F.max("action_weight").alias("action_weight"),
        )
    )


def with_fact_measures(events: DataFrame) -> DataFrame:
    """Add the three fact measures to each event. They are null if any fact key column is null."""
    has_keys = " AND ".join(f"{column} IS NOT NULL" for column in FACT_KEY)
    measure_exprs = zip(
        FACT_MEASURES, ("1", "is_meaningful_action", "action_weight"), strict=True
    )
    return events.selectExpr(
        "*",
        *(
            f"if({has_keys}, CAST({expr} AS BIGINT), NULL) AS {name}"
            for name, expr in measure_exprs
        ),
    )


def to_fact_rows(events: DataFrame) -> DataFrame:
    """Return unaggregated fact rows: one per event whose four key columns are all non-null.

    Operators that take a ``fact`` only ever sum its measures, so they accept these rows as well.
    This avoids a shuffle when the fact table is not persisted.
    """
    return (
        with_fact_measures(events)
        .dropna(subset="events_count")
        .select(*FACT_KEY, *FACT_MEASURES)
    )


def sum_measures(fact: DataFrame, *key: str) -> DataFrame:
    """Sum the three fact measures, grouped by ``key``."""
    return fact.groupBy(*key).agg(
        *(F.sum(measure).alias(measure) for measure in FACT_MEASURES)
    )


def engagement_fact(events: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate event count, meaningful event count and score by date, user, repository and event type."""
    return sum_measures(to_fact_rows(events), *FACT_KEY).withColumn(
        "transformed_at", lit(as_of)
    )


def compute_fact_changes(
    fact: DataFrame, withdrawn: DataFrame, added: DataFrame
) -> DataFrame:
    """Return the fact rows that change when some enriched events are retracted and others added.

    Each row has its new measures, with the previous values in ``<measure>_before``; 0 represents a missing row.
    Retracting and adding an event with the same keys is a no-op.
    """
    retractions = to_fact_rows(withdrawn).withColumns(
        {name: -col(name) for name in FACT_MEASURES}
    )
    deltas = sum_measures(
        to_fact_rows(added).unionByName(retractions), *FACT_KEY
    ).filter("events_count != 0")
    before_cols = {name: f"{name}_before" for name in FACT_MEASURES}
    # Force a sort-merge join: stored fact rows take only a few bytes each, so Spark would broadcast a million of them.
    existing_fact = (
        fact.select(*FACT_KEY, *FACT_MEASURES)
        .withColumnsRenamed(before_cols)
        .hint("merge")
    )
    return (
        deltas.join(existing_fact, FACT_KEY, "left")
        .fillna(0, subset=list(before_cols.values()))
        .withColumns(
            {name: col(before_cols[name]) + col(name) for name in FACT_MEASURES}
        )
    )


def build_engagement_edges(fact: DataFrame, measure: str) -> DataFrame:
    """Return the ``(user_id, repo_id)`` edges with a positive ``weight``, defined as the sum of ``measure``."""
    return (
        fact.groupBy("user_id", "repo_id")
        .agg(F.sum(measure).alias("weight"))
        .filter("weight > 0")
    )
