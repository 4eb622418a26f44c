"""Streaming queries over captured feed pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from signalmill.functions.scoring import action_weight
from signalmill.functions.utc import start_of_hour
from signalmill.operators.feed import extract_feed_events
from signalmill.plans.ingest import ingest_feed
from signalmill.settings import ACTION_WEIGHTS
from signalmill.sources.lake import FolderLake
from signalmill.sources.warehouse import Warehouse


def ingest_polls(
    pages: DataFrame, lake: FolderLake, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Run the ingestion job on each micro-batch. A poll's pages must arrive together, and an org's polls in order.

    High-water marks are stored in ``ingest_checkpoints`` rather than in streaming state, so the batch job can
    take over at any time and a high-volume org's pages need not be shuffled to one task. A replayed micro-batch
    either rewrites the same files or skips polls that the checkpoints already cover.
    """

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_feed(batch_df, lake, warehouse)

    return pages.writeStream.foreachBatch(ingest_batch).option(
        "checkpointLocation", checkpoint
    )


def hourly_activity(
    pages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    weights: Mapping[str, int] = ACTION_WEIGHTS,
) -> DataStreamWriter:
    """Maintain ``live_hourly_activity``: deduplicated event counts and scores per org, hour and event type."""
    table = warehouse.table("live_hourly_activity")
    totals = (
        extract_feed_events(pages)
        .selectExpr(
            "org",
            f"{start_of_hour('event_ts')} AS event_hour",
            "event_type",
            "event_id",
        )
        .dropDuplicates()
        .groupBy(*table.key)
        .agg(count("*").alias("events"))
        .withColumn(
            "engagement_score", expr(f"events * {action_weight('event_type', weights)}")
        )
    )
    writer = totals.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(lambda batch_df, _batch_id: table.merge(batch_df))
