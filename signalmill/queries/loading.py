"""Queries that load lake files into the raw table.

Queries that exercise file I/O use a lake restored to the file system. The others read the
same files directly from the dataset's table.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit

from signalmill.operators import backlog, lake_audits, lines
from signalmill.plans import archive
from signalmill.plans.load import (
    load_lake,
    record_files,
    replay_window,
    list_pending_files,
    validate_files,
)
from signalmill.queries.common import (
    SNAPSHOT,
    create_warehouse,
    parse_pending_files,
    restore_lake,
    restore_warehouse,
)
from signalmill.settings import Settings
from signalmill.sources.dataset import Dataset
from signalmill.sources.lake import TableBackedLake


def _parse_lake(data: Dataset) -> DataFrame:
    return lines.parse_files(TableBackedLake(data.lake_files()).read())


def load_lake_to_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT,
) -> DataFrame:
    """Load pending files, stopping at each org's first invalid file, and return the raw table."""
    data = Dataset.of(spark, data_dir)
    warehouse = restore_warehouse(data, output_dir, "raw_events", "file_ledger")
    load_lake(restore_lake(data), warehouse, settings.as_of)
    return warehouse.read("raw_events")


def upsert_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT,
) -> DataFrame:
    """Upsert the whole backlog, quarantining invalid lines, and return each raw row with its merge action."""
    data = Dataset.of(spark, data_dir)
    warehouse = restore_warehouse(data, output_dir, "raw_events", "file_ledger")
    raw_table = warehouse.table("raw_events")
    base_version = raw_table.version()
    load_lake(
        TableBackedLake(data.lake_files()),
        warehouse,
        settings.as_of,
        stop_at_bad_file=False,
    )
    return raw_table.with_merge_actions(base_version)


def replay_lake_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT,
    first_hour: datetime = datetime(2025, 3, 16, 0, tzinfo=UTC),
    last_hour: datetime = datetime(2025, 3, 27, 23, tzinfo=UTC),
) -> DataFrame:
    """Replay a range of landing hours to repair the raw table, and report the effect on each replayed event."""
    data = Dataset.of(spark, data_dir)
    warehouse = restore_warehouse(data, output_dir, "raw_events")
    return replay_window(
        restore_lake(data), warehouse, first_hour, last_hour, settings.as_of
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event files in the lake that the loader has not processed."""
    data = Dataset.of(spark, data_dir)
    return backlog.pending_files(restore_lake(data).listing(), data.file_ledger())


def scan_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake's event files as numbered lines."""
    return lines.scan_ndjson(restore_lake(Dataset.of(spark, data_dir)).read())


def check_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path, line number and rejection reason of every invalid line in the lake."""
    return lines.bad_lines(_parse_lake(Dataset.of(spark, data_dir))).drop("line")


def flatten_raw_events(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Flatten the valid lines of unprocessed files into raw table rows, without deduplicating."""
    return lines.flatten_raw_events(
        parse_pending_files(Dataset.of(spark, data_dir)), settings.as_of
    )


def advance_file_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT,
) -> DataFrame:
    """Deduplicate the file ledger by path, record the files a loader run would load, and flag new entries."""
    data = Dataset.of(spark, data_dir)
    warehouse = create_warehouse(spark, output_dir)
    ledger = warehouse.table("file_ledger")
    ledger.replace(
        data.file_ledger().groupBy("path").agg(F.max("updated_at").alias("updated_at"))
    )
    base_version = ledger.version()
    validated_files = validate_files(
        list_pending_files(TableBackedLake(data.lake_files()), warehouse)
    )
    record_files(validated_files.loaded_paths(), warehouse, settings.as_of)
    new_paths = ledger.merged_since(base_version).select(
        "path", lit(True).alias("is_new")
    )
    return ledger.read().join(new_paths, "path", "left").fillna({"is_new": False})


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a loader run: count total, new and loaded files and events read, per file, org and run."""
    data = Dataset.of(spark, data_dir)
    return backlog.load_audit(
        TableBackedLake(data.lake_files()).listing(),
        backlog.file_outcomes(parse_pending_files(data)),
    )


def compact_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the lake into a deduplicated archive partitioned by event date, and return per-partition stats."""
    archive_path = create_warehouse(spark, output_dir).location("event_archive")
    archived_events = archive.compact_lake(
        TableBackedLake(Dataset.of(spark, data_dir).lake_files()), archive_path
    )
    return archived_events.groupBy("event_date").agg(
        count("*").alias("events"),
        count_distinct("org").alias("orgs"),
        count_distinct("path").alias("source_files"),
        F.sum(col("copies") - 1).alias("copies_dropped"),
        F.sum(length("line")).alias("json_chars"),
    )


def reconcile_lake_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake, ledger and raw table per file to diagnose missing events."""
    data = Dataset.of(spark, data_dir)
    return lake_audits.reconcile_lake_with_raw(
        _parse_lake(data), data.file_ledger(), data.raw_events()
    )


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered to the lake more than once and report whether the duplicates differ."""
    return lake_audits.redelivered_events(_parse_lake(Dataset.of(spark, data_dir)))
