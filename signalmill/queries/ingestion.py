"""Queries that ingest captured feed pages into the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalmill.functions.utc import start_of_hour
from signalmill.operators import feed
from signalmill.plans.ingest import ingest_feed, read_landed_events, save_checkpoints
from signalmill.queries.common import restore_warehouse
from signalmill.scratch import materialize
from signalmill.sources.dataset import Dataset
from signalmill.sources.lake import FolderLake


def ingest_feed_to_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the feed into an empty lake and read back all landed events."""
    data = Dataset.of(spark, data_dir)
    warehouse = restore_warehouse(data, output_dir, "ingest_checkpoints")
    lake = FolderLake(spark, warehouse.location("lake"))
    ingest_feed(data.feed_pages(), lake, warehouse)
    return read_landed_events(lake, warehouse).selectExpr(
        "org",
        "batch_name",
        "line_no",
        "event_id",
        f"{start_of_hour('polled_at')} AS landed_hour",
        "event_json",
    )


def explode_event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode feed pages into one row per delivered event, numbered in delivery order."""
    return feed.explode_event_pages(Dataset.of(spark, data_dir).feed_pages())


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per poll with its batch, outcome and a flag for possible gaps in the feed."""
    data = Dataset.of(spark, data_dir)
    return feed.run_polls(data.feed_pages(), data.ingest_checkpoints()).select(
        *feed.MANIFEST_COLUMNS
    )


def advance_watermark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each org's checkpoint after all captured polls and flag those that advanced."""
    data = Dataset.of(spark, data_dir)
    warehouse = restore_warehouse(data, output_dir, "ingest_checkpoints")
    previous_checkpoints = warehouse.read("ingest_checkpoints")
    save_checkpoints(feed.run_polls(data.feed_pages(), previous_checkpoints), warehouse)
    return (
        warehouse.read("ingest_checkpoints")
        .join(
            previous_checkpoints.select(
                "org", col("last_poll_id").alias("poll_before")
            ),
            "org",
            "left",
        )
        .selectExpr(
            "org",
            "last_processed_id",
            "last_run",
            "last_poll_id IS DISTINCT FROM poll_before AS advanced",
        )
    )


def watermark_missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that appeared in the feed but were not ingested because of out-of-order ids or failed polls."""
    data = Dataset.of(spark, data_dir)
    pages = data.feed_pages()
    return feed.missed_events(
        pages, materialize(feed.run_polls(pages, data.ingest_checkpoints()))
    )
