"""Streaming queries that maintain one row per user. Each raw event must arrive exactly once.

State is one aggregate per user, and map-side aggregation limits skew from high-volume accounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from signalmill.operators.audiences import (
    flag_suppressed,
    is_new_user,
    meets_intent_threshold,
    suppress_users,
    user_window_totals,
)
from signalmill.operators.marts import dim_users, to_fact_rows
from signalmill.operators.staging import enrich_events, stage_events
from signalmill.settings import Settings
from signalmill.sources.warehouse import Warehouse


def high_intent_users(
    raw_events: DataFrame,
    suppressed: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings,
) -> DataStreamWriter:
    """Maintain ``live_high_intent_users``, adding each user in the micro-batch where they meet an intent threshold.

    The window start is fixed by ``settings``, so totals only increase and users are never removed.
    """
    table = warehouse.table("live_high_intent_users")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(
            suppress_users(
                batch_df.filter(meets_intent_threshold(settings)), suppressed
            )
        )

    totals = user_window_totals(
        to_fact_rows(enrich_events(stage_events(raw_events), settings.weights)),
        settings,
    )
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint)
    )


def first_seen_users(
    raw_events: DataFrame,
    suppressed: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings,
) -> DataStreamWriter:
    """Maintain ``live_users``: the user dimension plus ``is_newly_engaged``, which a late-arriving event can clear."""
    table = warehouse.table("live_users")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        is_member = is_new_user(settings).eqNullSafe(True) & ~col("is_suppressed")
        table.merge(
            flag_suppressed(batch_df, suppressed).select(
                *batch_df.columns, is_member.alias("is_newly_engaged")
            )
        )

    users = dim_users(
        enrich_events(stage_events(raw_events), settings.weights).dropna(
            subset="user_id"
        )
    )
    return (
        users.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint)
    )
