"""Ingestion job: write captured feed pages to the lake as NDJSON batches."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from signalmill import schemas
from signalmill.frames import with_chained_columns
from signalmill.functions.strict_json import parsing_steps
from signalmill.operators.feed import (
    events_after_watermark,
    advance_checkpoints,
    run_polls,
)
from signalmill.operators.lines import scan_ndjson
from signalmill.scratch import materialize
from signalmill.session import run_concurrently
from signalmill.sources.lake import FolderLake
from signalmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_TYPICAL_EVENT_BYTES = 4096


def ingest_feed(pages: DataFrame, lake: FolderLake, warehouse: Warehouse) -> DataFrame:
    """Land each poll's new events as one batch, advance the org checkpoints, and return the polls.

    Checkpoints are saved last. If the job fails before then, a retry polls from the previous watermarks
    and writes the same batches to the same paths, so no events are lost.
    """
    polls = land_polls(pages, lake, warehouse)
    save_checkpoints(polls, warehouse)
    return polls


def land_polls(pages: DataFrame, lake: FolderLake, warehouse: Warehouse) -> DataFrame:
    """Run the polls from the stored checkpoints, write their batches, and record them in ``poll_log``."""
    polls = materialize(run_polls(pages, warehouse.read("ingest_checkpoints")))
    batches = events_after_watermark(pages, polls).withColumn(
        "content", expr(r"array_join(events, '\n') || '\n'")
    )
    lake.write(batches, "page_no")
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table("poll_log").merge(polls.drop("last_page")),
            lambda: _log_outcomes(polls),
        ],
    )
    return polls


def save_checkpoints(polls: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the new watermark for each org that landed a batch. Other orgs are unchanged."""
    warehouse.table("ingest_checkpoints").merge(advance_checkpoints(polls))


def read_landed_events(lake: FolderLake, warehouse: Warehouse) -> DataFrame:
    """Read the landed batches from the lake, returning each event with its line number and ``poll_log`` entry."""
    batches = warehouse.read("poll_log").filter("outcome = 'landed'")
    files = lake.fetch(
        batches.withColumn("size_bytes", col("event_count") * _TYPICAL_EVENT_BYTES)
    )
    lines = with_chained_columns(
        scan_ndjson(files), parsing_steps("line", schemas.EVENT_ID, "event")
    )
    return lines.selectExpr(
        "path", "line_no", "event.id AS event_id", "line AS event_json"
    ).join(batches, "path", "left")


def _log_outcomes(polls: DataFrame) -> None:
    batch_count, event_count, failed_count, gap_count = polls.selectExpr(
        "count_if(outcome = 'landed')",
        "sum(event_count)",
        "count_if(outcome = 'failed')",
        "count_if(possible_gap)",
    ).first()
    log.info("landed %d events in %d batches", event_count or 0, batch_count)
    if failed_count or gap_count:
        log.warning(
            "%d polls failed and %d may have missed events; see the poll_log table",
            failed_count,
            gap_count,
        )
