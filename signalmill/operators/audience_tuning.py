"""Audience size diagnostics and what-if analysis across settings and run dates."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from signalmill.frames import create_literal_df
from signalmill.functions.casts import normalise_name
from signalmill.operators.audiences import (
    WINDOW_TOTAL_COLUMNS,
    flag_suppressed,
    in_window,
    is_new_user,
    meets_intent_threshold,
    suppress_users,
    user_activity,
)
from signalmill.operators.skew import join_totals
from signalmill.settings import Settings


def audience_diagnostics(
    activity: DataFrame, suppressed: DataFrame, settings: Settings
) -> DataFrame:
    """Count users per audience by the first exclusion rule they match, or as members if they match none."""
    exclusion_rules = {
        "high_intent": {
            "no_data": isnull("total_score"),
            "outside_window": isnull("score_last_n_days"),
            "below_threshold": ~meets_intent_threshold(settings),
            "suppressed": col("is_suppressed"),
        },
        "newly_engaged": {
            "no_data": isnull("first_event_ts"),
            "outside_window": ~is_new_user(settings),
            "suppressed": col("is_suppressed"),
        },
    }
    outcomes = {
        audience: coalesce(
            *(when(condition, name) for name, condition in rules.items()), lit("member")
        )
        for audience, rules in exclusion_rules.items()
    }
    counts = [
        struct(
            lit(audience).alias("audience"),
            lit(outcome).alias("outcome"),
            count_if(col(audience) == outcome).alias("users"),
        )
        for audience, rules in exclusion_rules.items()
        for outcome in [*rules, "member"]
    ]
    classified = flag_suppressed(activity, suppressed).withColumns(outcomes)
    return classified.agg(array(*counts).alias("counts")).select(inline("counts"))


def suppression_audit(
    events: DataFrame, suppressed: DataFrame, settings: Settings
) -> DataFrame:
    """Report the effect of each distinct suppression list entry. ``events`` is scanned twice.

    ``effect`` is ``no_id``, ``never_seen``, ``keeps_out`` (of an audience) or ``not_needed`` (for this run).
    ``reachable_namesakes`` counts the unsuppressed users who have used the entry's login. If it is above 0,
    the wrong id may be listed, and the user who opted out may still be contacted.
    """
    qualifies = (meets_intent_threshold(settings) | is_new_user(settings)).eqNullSafe(
        True
    )
    users = user_activity(events, settings).select(
        "user_id", qualifies.alias("qualifies")
    )
    logins = events.selectExpr("user_id", "user_login AS login").dropna().distinct()
    unsuppressed_per_login = (
        suppress_users(logins, suppressed)
        .groupBy("login")
        .agg(count("*").alias("namesakes"))
    )
    entries = (
        suppressed.groupBy("user_id", "user_login")
        .agg(count("*").alias("entries"))
        .withColumn("login", expr(f"nullif({normalise_name('user_login')}, '')"))
        .join(users, "user_id", "left")
    )
    effect_expr = """CASE WHEN user_id IS NULL THEN 'no_id' WHEN qualifies IS NULL THEN 'never_seen'
        WHEN qualifies THEN 'keeps_out' ELSE 'not_needed' END AS effect"""
    return join_totals(entries, unsuppressed_per_login, "login", "left").selectExpr(
        "user_id",
        "user_login",
        "entries",
        effect_expr,
        "nvl(namesakes, 0) AS reachable_namesakes",
    )


def threshold_sweep(
    fact: DataFrame,
    suppressed: DataFrame,
    settings: Settings,
    windows: Sequence[int] = (7, 14, 30, 60),
    score_thresholds: Sequence[int] = (5, 10, 20, 50),
    action_thresholds: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Compute the high-intent audience size for every combination of window and thresholds.

    The fact table is scanned once. Totals above the highest threshold are equivalent and can be capped, so
    users aggregate to a small histogram per window, and only that is joined to the parameter grid.
    """

    def build_window_totals(days: int) -> Column:
        def sum_with_cap(measure: str, cap: int) -> Column:
            total = F.sum(
                when(in_window(replace(settings, window_days=days)), col(measure))
            )
            return when(total > cap, cap).otherwise(total)

        return struct(
            lit(days).alias("window_days"),
            sum_with_cap("engagement_score", max(score_thresholds)).alias("score"),
            sum_with_cap("meaningful_events_count", max(action_thresholds)).alias(
                "actions"
            ),
        )

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    user_totals = (
        fact.filter(in_window(replace(settings, window_days=max(windows))))
        .groupBy("user_id")
        .agg(array(*map(build_window_totals, windows)).alias("totals"))
    )
    histogram = (
        flag_suppressed(user_totals, suppressed)
        .select("is_suppressed", inline("totals"))
        .groupBy("window_days", "score", "actions", "is_suppressed")
        .count()
    )
    grid = create_literal_df(
        fact.sparkSession,
        product(windows, score_thresholds, action_thresholds),
        "window_days int, score_threshold int, action_threshold int",
    )
    meets_score = expr("score >= score_threshold")
    meets_actions = expr("actions >= action_threshold")
    is_suppressed = col("is_suppressed")
    audience_sizes = (
        histogram.join(grid, "window_days")
        .groupBy(*grid.columns)
        .agg(
            count_users_if(~is_suppressed & (meets_score | meets_actions)).alias(
                "members"
            ),
            count_users_if(~is_suppressed & meets_score & ~meets_actions).alias(
                "score_only"
            ),
            count_users_if(~is_suppressed & ~meets_score & meets_actions).alias(
                "actions_only"
            ),
            count_users_if(is_suppressed & (meets_score | meets_actions)).alias(
                "suppressed"
            ),
        )
    )
    return grid.join(audience_sizes, grid.columns, "left").fillna(0)


def membership_history(
    fact: DataFrame, suppressed: DataFrame, settings: Settings, start_date: date
) -> DataFrame:
    """Reconstruct each user's high-intent membership intervals as if the audience had been built daily.

    Each day is evaluated point-in-time, ignoring later events. A window total changes only when an active date
    enters or leaves the window, so only those days are evaluated. A user's partition has at most one row per day.
    """
    end_date = settings.run_date
    change_points = array(
        struct(col("event_date").alias("day"), lit(1).alias("sign")),
        struct(
            date_add("event_date", settings.window_days + 1).alias("day"),
            lit(-1).alias("sign"),
        ),
    )
    daily_deltas = (
        fact.filter(
            col("event_date").between(
                start_date - timedelta(days=settings.window_days), end_date
            )
        )
        .select("*", inline(change_points))
        .filter(col("day") <= end_date)
        .groupBy("user_id", greatest("day", lit(start_date)).alias("day"))
        .agg(
            *(
                F.sum(col(measure) * col("sign")).alias(measure)
                for measure in WINDOW_TOTAL_COLUMNS
            )
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_member = col("is_member")
    # Gaps and islands: an interval groups consecutive member days with the non-member day that ends it.
    interval_id = count_if(~is_member).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        suppress_users(daily_deltas, suppressed)
        .withColumns(
            {
                total: F.sum(measure).over(user_window)
                for measure, total in WINDOW_TOTAL_COLUMNS.items()
            }
        )
        .withColumn(
            "is_member",
            (col("events_last_n_days") > 0) & meets_intent_threshold(settings),
        )
        .withColumn("stretch", interval_id)
        .groupBy("user_id", "stretch")
        .agg(
            F.min(when(is_member, col("day"))).alias("entered_on"),
            F.min(when(~is_member, col("day"))).alias("left_on"),
            F.max(when(is_member, col("score_last_n_days"))).alias("peak_score"),
        )
        .dropna(subset="entered_on")
    )
    member_days = datediff(
        coalesce("left_on", lit(end_date + timedelta(days=1))), "entered_on"
    )
    return intervals.select(
        "user_id",
        "entered_on",
        "left_on",
        member_days.alias("member_days"),
        "peak_score",
    )
