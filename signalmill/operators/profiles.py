"""Current state of users and repositories, with renames resolved."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    max_by,
    min_by,
    struct,
)

from signalmill.operators.marts import with_fact_measures
from signalmill.operators.skew import RANGE_BUCKET, with_range_bucket
from signalmill.scratch import materialize, spool


def build_name_history(staged: DataFrame, key_col: str, name_col: str) -> DataFrame:
    """Build an SCD Type 2 name history: one row per run of consecutive events with the same user or repository name.

    ``key_col`` and ``name_col`` are staged columns. Runs are detected within similarly sized range buckets
    and then merged across bucket boundaries, so no single task processes all events of a hot key.
    """
    sort_cols = [key_col, "event_ts", "event_id"]
    events = with_range_bucket(
        spool(staged.select(*sort_cols, name_col).dropna()), *sort_cols
    )
    bucket_window = Window.partitionBy(key_col, RANGE_BUCKET).orderBy(
        "event_ts", "event_id"
    )
    runs = materialize(
        events.withColumn(
            "is_new_name", ~col(name_col).eqNullSafe(lag(name_col).over(bucket_window))
        )
        .withColumn("run", count_if("is_new_name").over(bucket_window))
        .groupBy(key_col, RANGE_BUCKET, "run", name_col)
        .agg(F.min("event_ts").alias("valid_from"), count("*").alias("events_count"))
    )

    key_window = Window.partitionBy(key_col).orderBy(RANGE_BUCKET)
    continues_previous_run = col("first_name").eqNullSafe(
        lag("last_name").over(key_window)
    )
    offsets = (
        runs.groupBy(key_col, RANGE_BUCKET)
        .agg(
            count("*").alias("runs"),
            min_by(name_col, "run").alias("first_name"),
            max_by(name_col, "run").alias("last_name"),
        )
        .withColumn("new_runs", col("runs") - continues_previous_run.cast("int"))
        .select(
            key_col,
            RANGE_BUCKET,
            (F.sum("new_runs").over(key_window) - col("runs")).alias("offset"),
        )
    )
    versions = (
        runs.join(offsets, [key_col, RANGE_BUCKET])
        .groupBy(key_col, expr("CAST(offset + run AS INT) AS version"), name_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("events_count").alias("events_count"),
        )
    )
    end_times = versions.filter("version > 1").selectExpr(
        key_col, "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times, [key_col, "version"], "left").selectExpr(
        key_col,
        "version",
        name_col,
        "valid_from",
        "valid_to",
        "events_count",
        "valid_to IS NULL AS is_current",
    )


def user_current_profile(events: DataFrame) -> DataFrame:
    """Return each user's current login, lifetime engagement and highest-scoring repository.

    Grouping sets aggregate each user's events by login, by date and by repository in one pass. This spreads
    a hot user over many groups, and the final aggregation only counts and compares those groups.
    """
    grouping_sets = [
        ["user_id", "user_login"],
        ["user_id", "event_date"],
        ["user_id", "repo_id"],
    ]
    return (
        with_fact_measures(events.dropna(subset="user_id"))
        .groupingSets(grouping_sets, "user_id", "user_login", "event_date", "repo_id")
        .agg(
            F.max(struct("event_ts", "event_id")).alias("latest"),
            F.sum("engagement_score").alias("score"),
        )
        .selectExpr(
            "*",
            "if(user_login IS NOT NULL AND latest.event_ts IS NOT NULL, latest, NULL) AS login_used",
            "if(repo_id IS NOT NULL AND score IS NOT NULL, struct(-score, repo_id), NULL) AS repo_rank",
        )
        .groupBy("user_id")
        .agg(
            max_by("user_login", "login_used").alias("current_login"),
            count("user_login").alias("login_count"),
            expr("sum(if(repo_rank IS NULL, 0, score)) AS total_score"),
            expr("count(event_date, score) AS active_days"),
            count("repo_rank").alias("repo_count"),
            F.min("repo_rank")["repo_id"].alias("top_repo_id"),
        )
    )
