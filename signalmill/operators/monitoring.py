"""Health metrics for loaded data: freshness, load lag, dropped events and JSON schema drift."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from signalmill import schemas
from signalmill.frames import create_literal_df, with_chained_columns
from signalmill.functions.casts import normalise_event_type
from signalmill.functions.lake_paths import path_org
from signalmill.functions.strict_json import (
    object_fields,
    parsing_steps,
    skeleton,
    skeleton_type,
)
from signalmill.functions.utc import SECONDS_PER_DAY, utc_date
from signalmill.operators.skew import look_up, with_running_total
from signalmill.scratch import materialize

_MICROSECOND = timedelta(microseconds=1)


def check_freshness(
    raw: DataFrame,
    as_of: datetime,
    warn_after: timedelta = timedelta(days=2),
    error_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Report the age of the latest load, for the whole table and for each org. An empty table is an ``error``."""
    scopes_expr = "stack(2, 'table', 'raw_events', 'org', org) AS (scope, name)"
    latest_loads = (
        raw.groupBy(expr(f"{path_org('ingested_file')} AS org"))
        .agg(F.max("loaded_at").alias("loaded_at"))
        .selectExpr(scopes_expr, "loaded_at")
        .dropna(subset="name")
    )
    table_scope = create_literal_df(
        raw.sparkSession, [("table", "raw_events")], "scope string, name string"
    )
    age_us = unix_micros(lit(as_of)) - unix_micros("max_loaded_at")
    status = when(age_us <= warn_after // _MICROSECOND, "pass").when(
        age_us <= error_after // _MICROSECOND, "warn"
    )
    return (
        latest_loads.unionByName(table_scope, allowMissingColumns=True)
        .groupBy("scope", "name")
        .agg(F.max("loaded_at").alias("max_loaded_at"))
        .withColumns(
            {
                "age_seconds": unix_seconds(timestamp_micros(age_us)),
                "status": status.otherwise("error"),
            }
        )
    )


def org_flow_status(
    polls: DataFrame, file_outcomes: DataFrame, freshness: DataFrame
) -> DataFrame:
    """Report each org's ingestion bottleneck between the feed and the raw table.

    ``bottleneck`` is the first match among ``bad_file`` (the loader stops at ``first_bad_file``),
    ``feed`` (the last poll failed) and ``backlog`` (files are pending load), otherwise ``none``.
    """
    poll_stats = polls.groupBy("org").agg(
        expr("count_if(outcome = 'failed') AS failed_polls"),
        expr("count_if(possible_gap) AS possible_gaps"),
        expr("max_by(outcome, poll_id) AS last_poll"),
    )
    file_stats = file_outcomes.groupBy("org").agg(
        expr("count(*) AS pending_files"),
        expr("sum(if(status = 'loaded', 0, events)) AS blocked_events"),
        expr("min(if(status = 'failed', path, NULL)) AS first_bad_file"),
    )
    latest_loads = freshness.filter("scope = 'org'").selectExpr(
        "name AS org", "max_loaded_at"
    )
    bottleneck_expr = """CASE WHEN first_bad_file IS NOT NULL THEN 'bad_file' WHEN last_poll = 'failed' THEN 'feed'
        WHEN pending_files > 0 THEN 'backlog' ELSE 'none' END"""
    org_stats = (
        poll_stats.join(file_stats, "org", "full")
        .join(latest_loads, "org", "full")
        .fillna(0)
    )
    return org_stats.withColumn("bottleneck", expr(bottleneck_expr))


def fact_coverage(events: DataFrame) -> DataFrame:
    """Count the events included in the fact table per load date, and those dropped by their first null key column."""
    outcome_expr = """CASE
        WHEN event_date IS NULL THEN 'no_date'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN repo_id IS NULL THEN 'no_repo'
        WHEN event_type IS NULL THEN 'no_type'
        ELSE 'counted' END AS outcome"""
    return (
        events.selectExpr(
            f"{utc_date('loaded_at')} AS load_date", outcome_expr, "action_weight"
        )
        .groupBy("load_date", "outcome")
        .agg(count("*").alias("events"), F.sum("action_weight").alias("score"))
    )


def load_lag_profile(staged: DataFrame) -> DataFrame:
    """Profile the lag in seconds from event time to load time per load date, with exact percentiles.

    The percentiles come from a histogram with one row per second of lag, so no task sorts a whole day.
    """

    def count_events_where(condition: str) -> Column:
        return expr(f"sum(if({condition}, occurrences, 0))")

    def lag_percentile(percent: int) -> Column:
        return expr(
            f"min(if(100 * reached >= {percent} * events, lag, NULL)) AS p{percent}_lag"
        )

    histogram = materialize(
        staged.dropna(subset="event_ts")
        .selectExpr(
            f"{utc_date('loaded_at')} AS load_date",
            "unix_seconds(loaded_at) - unix_seconds(event_ts) AS lag",
        )
        .groupBy("load_date", "lag")
        .agg(count("*").alias("occurrences"))
    )
    totals = histogram.groupBy("load_date").agg(
        F.sum("occurrences").alias("events"),
        count_events_where(f"lag > {SECONDS_PER_DAY}").alias("late_events"),
        count_events_where("lag < 0").alias("future_events"),
    )
    cumulative = with_running_total(
        histogram, "reached", col("occurrences"), group=["load_date"], order=["lag"]
    )
    return (
        look_up(cumulative, totals, "load_date", spread_by="lag")
        .groupBy(*totals.columns)
        .agg(lag_percentile(50), lag_percentile(95), F.max("lag").alias("max_lag"))
    )


def payload_field_profile(raw: DataFrame) -> DataFrame:
    """Profile the top two levels of JSON fields per event type, with their JSON type and load time range.

    Events are first counted by payload shape, so only the distinct shapes are exploded into fields.
    """
    time_aggs = [
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    ]
    shapes = (
        with_chained_columns(raw, parsing_steps("payload", schemas.EVENT_TYPE, "event"))
        .selectExpr(
            "payload", "loaded_at", "inline(if(event IS NULL, NULL, array(event)))"
        )
        .selectExpr(
            f"{normalise_event_type('type')} AS event_type",
            f"{skeleton('payload')} AS shape",
            "loaded_at AS first_loaded_at",
            "loaded_at AS last_loaded_at",
        )
        .groupBy("event_type", "shape")
        .agg(count("*").alias("events"), *time_aggs)
    )
    nested_objects = (
        f"filter({object_fields('shape')}, field -> startswith(field.value, '{{'))"
    )
    all_objects = f"""array_prepend(
        transform({nested_objects}, field -> named_struct('parent', '$.' || field.key, 'object', field.value)),
        named_struct('parent', '$', 'object', shape))"""
    return (
        shapes.selectExpr("*", f"inline({all_objects})")
        .selectExpr("*", f"inline({object_fields('object')}) AS (field, value)")
        .groupBy(
            "event_type",
            "parent",
            "field",
            expr(f"{skeleton_type('value')} AS json_type"),
        )
        .agg(F.sum("events").alias("events"), *time_aggs)
    )
