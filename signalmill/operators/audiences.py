"""Audiences: the user segments that a campaign targets.

An audience is a filter on a DataFrame with one row per user, taken either from the stored marts or from
:func:`user_activity`, which makes a single pass over events. To avoid skew, the suppression list is applied
last, once even the most active account is aggregated to one row. The list grows with the user base, so
whether to broadcast it is left to Spark's auto-broadcast threshold.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from signalmill.frames import union_all
from signalmill.functions.utc import utc_date
from signalmill.operators.marts import (
    aggregate_by_user,
    sum_measures,
    with_fact_measures,
)
from signalmill.settings import Settings

# Maps each fact table measure to the column that holds its sum over the audience window.
WINDOW_TOTAL_COLUMNS = {
    "events_count": "events_last_n_days",
    "meaningful_events_count": "meaningful_actions_last_n_days",
    "engagement_score": "score_last_n_days",
}


def suppress_users(df: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Drop the rows of suppressed users. ``user_id`` is the only join key, and null ids never match."""
    return df.join(suppressed.select("user_id"), "user_id", "left_anti").select(
        *df.columns
    )


def unsuppressed_totals(
    fact: DataFrame, suppressed: DataFrame, *grain: str
) -> DataFrame:
    """Sum the fact table's measures by user and ``grain``, excluding suppressed users.

    Aggregates before the join to avoid skew: a list too large to broadcast would shuffle a hot key's rows to one task.
    """
    return suppress_users(sum_measures(fact, "user_id", *grain), suppressed)


def flag_suppressed(users: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Add ``is_suppressed``, which is never null."""
    suppression_flags = (
        suppressed.select("user_id").distinct().withColumn("is_suppressed", lit(True))
    )
    return users.join(suppression_flags, "user_id", "left").fillna(
        {"is_suppressed": False}
    )


def in_window(settings: Settings) -> Column:
    """Check whether ``event_date`` is in the audience window, which includes dates after the run date."""
    return col("event_date") >= lit(settings.window_start)


def meets_intent_threshold(settings: Settings) -> Column:
    """Check whether a user's window totals meet the score threshold or the action threshold."""
    return (col("score_last_n_days") >= settings.score_threshold) | (
        col("meaningful_actions_last_n_days") >= settings.action_threshold
    )


def is_new_user(settings: Settings) -> Column:
    """Check whether a user's first event of any type is at or after ``settings.new_user_start``."""
    return col("first_event_ts") >= lit(settings.new_user_start)


def user_window_totals(fact: DataFrame, settings: Settings) -> DataFrame:
    """Sum events, meaningful actions and score for each user who was active in the window."""
    totals = (
        F.sum(measure).alias(total) for measure, total in WINDOW_TOTAL_COLUMNS.items()
    )
    return fact.filter(in_window(settings)).groupBy("user_id").agg(*totals)


def user_activity(events: DataFrame, settings: Settings, *grain: str) -> DataFrame:
    """Aggregate events by user and ``grain`` into the user dimension columns, ``total_score`` and window totals.

    A total is null if the user has no fact row in its period. Spark prunes unused columns.
    """
    totals = {
        total: when(in_window(settings), col(measure))
        for measure, total in WINDOW_TOTAL_COLUMNS.items()
    }
    return aggregate_by_user(
        with_fact_measures(events),
        *grain,
        total_score=col("engagement_score"),
        **totals
    )


def high_intent_users(
    users: DataFrame, suppressed: DataFrame, settings: Settings, *grain: str
) -> DataFrame:
    """Return unsuppressed users who meet the score or meaningful action threshold in the window.

    ``users`` holds each user's login and window totals, broken down by ``grain`` if given.
    """
    members = suppress_users(users.filter(meets_intent_threshold(settings)), suppressed)
    return members.select(
        *grain,
        "user_id",
        "user_login",
        *WINDOW_TOTAL_COLUMNS.values(),
        _generated_at(settings)
    )


def newly_engaged_users(
    users: DataFrame, suppressed: DataFrame, settings: Settings
) -> DataFrame:
    """Return unsuppressed rows of the user dimension whose first event, meaningful or not, is recent."""
    members = suppress_users(users.filter(is_new_user(settings)), suppressed)
    timestamp_columns = ["first_event_ts", "first_meaningful_event_ts", "last_event_ts"]
    return members.select(
        "user_id", "user_login", *timestamp_columns, _generated_at(settings)
    )


def lapsed_users(
    activity: DataFrame, suppressed: DataFrame, settings: Settings
) -> DataFrame:
    """Return the win-back audience: users inactive for a full window whose lifetime score meets the threshold."""
    is_inactive = col("last_meaningful_event_ts") < lit(
        settings.days_ago(settings.window_days)
    )
    lapsed = activity.filter(
        is_inactive & (col("total_score") >= settings.score_threshold)
    )
    days_inactive = datediff(
        lit(settings.run_date), expr(utc_date("last_meaningful_event_ts"))
    )
    return suppress_users(lapsed, suppressed).select(
        "user_id",
        "user_login",
        "last_meaningful_event_ts",
        "total_score",
        days_inactive.alias("days_inactive"),
    )


def combine_audiences(
    high_intent: DataFrame, newly_engaged: DataFrame, users: DataFrame
) -> DataFrame:
    """Union the two audiences for delivery. A user in both has two rows."""
    user_columns = ["user_id", "user_login", "first_event_ts", "last_event_ts"]
    scored = high_intent.select("user_id", "score_last_n_days").join(users, "user_id")
    return scored.select(
        lit("high_intent").alias("audience"), *user_columns, "score_last_n_days"
    ).unionByName(
        newly_engaged.select(lit("newly_engaged").alias("audience"), *user_columns),
        allowMissingColumns=True,
    )


def audience_members(audiences: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``audience``, ``user_id`` and ``user_login`` for every audience member with a non-null id."""
    members = (
        df.select(lit(name).alias("audience"), "user_id", "user_login")
        for name, df in audiences.items()
    )
    return union_all(members).dropna(subset="user_id")


def audience_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two :func:`audience_members` snapshots, returning the members to ``add`` or ``remove``."""
    join_keys = ["audience", "user_id"]
    return union_all(
        left.join(right, join_keys, "left_anti").select(
            *join_keys, lit(action).alias("action"), "user_login"
        )
        for action, left, right in (
            ("add", current, previous),
            ("remove", previous, current),
        )
    )


def score_band(score: Column) -> Column:
    """Bucket a window score into the strata used to compare a campaign's arms."""
    return when(score < 20, "low").when(score < 50, "mid").otherwise("high")


def assign_holdout(
    audience: DataFrame, campaign: str, control_share: float
) -> DataFrame:
    """Assign each high-intent user to the ``control`` or ``treatment`` arm of a campaign.

    Assignment uses a hash of the campaign and user id, so it is stable across reruns and membership
    changes, and each campaign gets a different holdout group.
    """
    if not 0 <= control_share <= 1:
        raise ValueError("control_share must lie between 0 and 1")
    hash_fraction = shiftrightunsigned(xxhash64(lit(campaign), "user_id"), 11) / float(
        2**53
    )
    return audience.select(
        "user_id",
        score_band(col("score_last_n_days")).alias("score_band"),
        when(hash_fraction < control_share, "control")
        .otherwise("treatment")
        .alias("arm"),
    )


def _generated_at(settings: Settings) -> Column:
    return lit(settings.as_of).alias("audience_generated_at")
