"""User behaviour metrics: active users, retention, funnels and sessions.

Events are always pre-aggregated by user and time bucket, so a per-user window holds one row per bucket
regardless of how many events a bot produces. User suppression is also applied after pre-aggregation.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    expr,
    first,
    flatten,
    lag,
    lead,
    least,
    lit,
    row_number,
    trunc,
    try_divide,
    unix_seconds,
    when,
)

from signalmill.functions.utc import period_number
from signalmill.operators.audiences import suppress_users
from signalmill.scratch import spool

_ACTIVITY_WINDOWS = (1, 7, 30)


def rolling_active_users(
    fact: DataFrame, suppressed: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, plus new users, for each date in the range.

    Each active date is carried forward until the user's next one, so a user appears once per report date.
    This allows plain sums instead of a distinct count per window.
    """
    max_window_days = max(_ACTIVITY_WINDOWS)
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    covered_days = least(
        datediff(lead("event_date").over(user_window), "event_date"),
        lit(max_window_days),
    )
    counts = (
        suppress_users(fact.select("user_id", "event_date").distinct(), suppressed)
        .withColumns(
            {"days": covered_days, "is_first": row_number().over(user_window) == 1}
        )
        .groupBy("event_date", "days", "is_first")
        .agg(count("*").alias("users"))
        .selectExpr("*", "explode(sequence(0, days - 1)) AS age")
        .groupBy(expr("date_add(event_date, age) AS report_date"))
        .agg(
            *(
                expr(f"sum(if(age < {days}, users, 0)) AS users_{days}d")
                for days in _ACTIVITY_WINDOWS
            ),
            expr("sum(if(age = 0 AND is_first, users, 0)) AS new_users"),
        )
    )
    date_spine = fact.sparkSession.range(
        (last_date - first_date).days + 1, numPartitions=1
    ).select(date_add(lit(first_date), col("id").cast("int")).alias("report_date"))
    report = date_spine.join(counts, "report_date", "left").fillna(0)
    return report.withColumn(
        "stickiness", try_divide("users_1d", f"users_{max_window_days}d")
    )


def cohort_retention(events: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by week of first activity. Weeks start on Monday."""
    weekly_activity = (
        events.dropna(subset=["user_id", "event_date"])
        .groupBy("user_id", trunc("event_date", "week").alias("week"))
        .agg(bool_or("is_meaningful_action").alias("is_meaningful"))
    )
    return (
        suppress_users(weekly_activity, suppressed)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            expr("CAST(datediff(week, cohort_week) DIV 7 AS INT) AS week_no"),
        )
        .agg(
            count("*").alias("active_users"),
            count_if("is_meaningful").alias("meaningful_users"),
        )
        .withColumn(
            "cohort_size",
            first("active_users").over(
                Window.partitionBy("cohort_week").orderBy("week_no")
            ),
        )
        .selectExpr(
            "cohort_week",
            "week_no",
            "cohort_size",
            "active_users",
            "meaningful_users",
            "active_users / cohort_size AS retention",
        )
    )


def contribution_funnel(events: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Count users per repository who watch, then discuss, then send a pull request, strictly in that order.

    For each user, repository and day, only candidate timestamps are kept: the first for each step, and the
    first after each candidate for the previous step. Whole-second precision bounds the size of the daily sets.
    """

    def first_after_expr(timestamps: str, start: str) -> str:
        return f"array_min(filter({timestamps}, time -> time > {start}))"

    step_expr = """CASE
        WHEN event_type = 'WATCHEVENT' THEN 'watch'
        WHEN event_type IN ('ISSUESEVENT', 'ISSUECOMMENTEVENT') THEN 'discussion'
        WHEN event_type = 'PULLREQUESTEVENT' THEN 'pull' END AS step"""
    daily_steps = (
        events.selectExpr(
            "user_id",
            "repo_id",
            "event_date",
            "unix_seconds(event_ts) AS second",
            step_expr,
        )
        .dropna()
        .groupBy("user_id", "repo_id", "event_date")
        .agg(
            expr("min(if(step = 'watch', second, NULL)) AS watched"),
            expr("collect_set(if(step = 'discussion', second, NULL)) AS discussions"),
            expr("collect_set(if(step = 'pull', second, NULL)) AS pulls"),
        )
        .withColumn(
            "discussions",
            expr(
                f"array(array_min(discussions), {first_after_expr('discussions', 'watched')})"
            ),
        )
        .withColumn(
            "pulls",
            expr(
                f"array_append(transform(discussions, start -> {first_after_expr('pulls', 'start')}), array_min(pulls))"
            ),
        )
    )
    user_funnels = (
        daily_steps.groupBy("user_id", "repo_id")
        .agg(
            F.min("watched").alias("watched"),
            *(
                flatten(collect_list(column)).alias(column)
                for column in ("discussions", "pulls")
            ),
        )
        .dropna(subset="watched")
        .withColumn("discussed", expr(first_after_expr("discussions", "watched")))
        .withColumn("contributed", expr(first_after_expr("pulls", "discussed")))
    )
    return (
        suppress_users(user_funnels, suppressed)
        .groupBy("repo_id")
        .agg(
            count("*").alias("watchers"),
            count("discussed").alias("discussers"),
            count("contributed").alias("contributors"),
            expr("avg(contributed - watched) AS mean_seconds_to_contribute"),
        )
    )


def user_sessions(
    events: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's events, starting a new session after inactivity longer than ``gap``.

    Events are bucketed into time slots of length ``gap``. A session boundary cannot fall between events
    in the same slot, so only each slot's first and last timestamps are needed to find session starts.
    """
    gap_sec = int(gap.total_seconds())
    time_bounds = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    slot_repos = spool(
        events.dropna(subset=["user_id", "event_ts"])
        .selectExpr(
            "*",
            f"{period_number('event_ts', gap_sec)} AS slot",
            "event_ts AS first_ts",
            "event_ts AS last_ts",
        )
        .groupBy("user_id", "slot", "repo_id")
        .agg(
            *time_bounds,
            count("*").alias("events"),
            F.sum("action_weight").alias("score"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_sec = unix_seconds("first_ts") - unix_seconds(lag("last_ts").over(user_window))
    slot_sessions = (
        slot_repos.groupBy("user_id", "slot")
        .agg(*time_bounds)
        .withColumn(
            "opened", when(idle_sec.isNull() | (idle_sec > gap_sec), col("first_ts"))
        )
        .select(
            "user_id", "slot", F.max("opened").over(user_window).alias("session_start")
        )
    )
    return (
        slot_repos.join(slot_sessions, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_ts").alias("session_end"),
            F.sum("events").alias("events_count"),
            count_distinct("repo_id").alias("repo_count"),
            F.sum("score").alias("engagement_score"),
        )
    )
