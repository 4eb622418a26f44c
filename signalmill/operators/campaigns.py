"""Campaign measurement: treatment-versus-control lift and last-touch attribution of engagement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_samp,
    when,
)

from signalmill.functions.utc import SECONDS_PER_DAY
from signalmill.operators.audiences import score_band
from signalmill.operators.skew import look_up
from signalmill.scratch import spool

EFFECT_DAYS = 14

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96
_ARMS = ("treatment", "control")


def campaign_lift(
    sends: DataFrame,
    events: DataFrame,
    window_totals: DataFrame,
    days: int = EFFECT_DAYS,
) -> DataFrame:
    """Compute arm sizes, means, lift and standard error per campaign, score band (plus ``all``) and measure.

    Users count once per campaign, from their first send; users in both arms are excluded. The measures use their
    enriched ``events`` over the following ``days``: the total ``score``, and whether they ``engaged`` at all.
    Score bands are derived from ``window_totals``, which must predate the campaign.
    """
    participants = spool(
        sends.dropna()
        .filter(col("arm").isin(*_ARMS))
        .groupBy("campaign", "user_id")
        .agg(
            F.min("arm").alias("arm"),
            F.max("arm").alias("other_arm"),
            F.min(unix_micros("sent_at")).alias("start"),
        )
        .filter("arm = other_arm")
    )
    outcomes = (
        look_up(_outcome_events(events), participants, "user_id", spread_by="draw")
        .filter(f"at >= start AND at < start + {_days_to_microseconds(days)}")
        .groupBy("campaign", "user_id")
        .agg(F.sum("action_weight").alias("outcome"))
    )
    user_measures = (
        look_up(
            participants, window_totals, "user_id", spread_by="campaign", how="left"
        )
        .join(outcomes, ["campaign", "user_id"], "left")
        .withColumn(
            "score_band",
            explode(
                array(score_band(coalesce("score_last_n_days", lit(0))), lit("all"))
            ),
        )
        .selectExpr(
            "*",
            "stack(2, 'score', nvl(outcome, 0), 'engaged', nvl2(outcome, 1L, 0L)) AS (measure, value)",
        )
    )
    arm_values = {arm: when(col("arm") == arm, col("value")) for arm in _ARMS}
    variances = [
        try_divide(var_samp(value), count(value)) for value in arm_values.values()
    ]
    lift = avg(arm_values["treatment"]) - avg(arm_values["control"])
    margin = _Z_95 * col("std_error")
    return (
        user_measures.groupBy("campaign", "score_band", "measure")
        .agg(
            *(count(value).alias(f"{arm}_users") for arm, value in arm_values.items()),
            *(avg(value).alias(f"{arm}_mean") for arm, value in arm_values.items()),
            lift.alias("lift"),
            sqrt(sum(variances)).alias("std_error"),
        )
        .withColumns({"ci_low": col("lift") - margin, "ci_high": col("lift") + margin})
    )


def campaign_attribution(
    sends: DataFrame, events: DataFrame, days: int = EFFECT_DAYS
) -> DataFrame:
    """Aggregate meaningful engagement by date and last-touch campaign, with a lookback window of ``days``.

    The campaign is null for events with no message in the window. Ties on send time resolve to the minimum campaign.
    An event is contested if its window contains messages from more than one campaign.
    """
    span_us = _days_to_microseconds(days)
    # Bucket time into periods the length of the attribution window, so each message applies to two periods.
    # Events then join only their user's recent messages, and no task needs all of a high-volume user's events.
    messages = (
        sends.dropna()
        .filter("arm = 'treatment'")
        .groupBy("user_id", unix_micros("sent_at").alias("sent"))
        .agg(
            F.min("campaign").alias("campaign"),
            (F.min("campaign") != F.max("campaign")).alias("is_shared"),
        )
        .selectExpr(
            "*",
            f"explode(array(sent - pmod(sent, {span_us}), sent - pmod(sent, {span_us}) + {span_us})) AS period",
        )
    )
    send_window = Window.partitionBy("user_id", "period").orderBy("sent")
    campaign_changed = lag("campaign").over(send_window) != col("campaign")
    competing_send = when(col("is_shared"), col("sent")).when(
        campaign_changed, lag("sent").over(send_window)
    )
    recent_messages = (
        messages.withColumn("rival", competing_send)
        .withColumn("last_rival", F.max("rival").over(send_window))
        .groupBy("user_id", "period")
        .agg(collect_list(struct("sent", "campaign", "last_rival")).alias("messages"))
    )
    bucketed_events = _outcome_events(events).withColumn(
        "period", expr(f"at - pmod(at, {span_us})")
    )
    return (
        look_up(
            bucketed_events,
            recent_messages,
            ["user_id", "period"],
            spread_by="draw",
            how="left",
        )
        .withColumn(
            "last",
            expr(
                f"array_max(filter(messages, message -> message.sent BETWEEN at - {span_us - 1} AND at))"
            ),
        )
        .groupBy("last.campaign", "event_date")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            F.sum("action_weight").alias("engagement_score"),
            expr(f"count_if(last.last_rival > at - {span_us}) AS contested_events"),
        )
    )


def _days_to_microseconds(days: int) -> int:
    return days * SECONDS_PER_DAY * 1_000_000


def _outcome_events(events: DataFrame) -> DataFrame:
    """Return eligible outcome events with ``at`` in epoch microseconds, spooled so they are parsed only once."""
    eligible_events = events.filter("is_meaningful_action").dropna(
        subset=["user_id", "event_ts"]
    )
    return spool(
        eligible_events.selectExpr(
            "user_id",
            "event_date",
            "action_weight",
            "unix_micros(event_ts) AS at",
            "hash(event_id) AS draw",
        )
    )
