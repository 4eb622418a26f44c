"""Shared query helpers: default run timestamps, common transformations, and lake and warehouse setup."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from signalmill.operators.backlog import filter_unprocessed_files
from signalmill.operators.lines import parse_files
from signalmill.operators.marts import to_fact_rows
from signalmill.operators.staging import enrich_events, stage_events
from signalmill.scratch import new_scratch_path, create_temp_dir
from signalmill.settings import Settings
from signalmill.sources.catalog import Catalog
from signalmill.sources.dataset import Dataset
from signalmill.sources.lake import FolderLake, TableBackedLake
from signalmill.sources.suppression import read_suppression_list, write_suppression_list
from signalmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# By default, queries run as of the time of the dataset snapshot.
SNAPSHOT = Settings(as_of=datetime(2025, 4, 1, 6, tzinfo=UTC))

# Default timestamp of the previous run, used as the baseline for incremental runs.
PREVIOUS_RUN_AT = datetime(2025, 3, 15, tzinfo=UTC)


def enriched_events(data: Dataset, settings: Settings = SNAPSHOT) -> DataFrame:
    """Stage and score all raw events."""
    return enrich_events(stage_events(data.raw_events()), settings.weights)


def event_fact(data: Dataset, settings: Settings = SNAPSHOT) -> DataFrame:
    """Return fact rows at event grain, for queries that apply their own aggregation."""
    return to_fact_rows(enriched_events(data, settings))


def parse_pending_files(data: Dataset) -> DataFrame:
    """Parse the lines of event files that are not yet in the file ledger."""
    return parse_files(
        filter_unprocessed_files(
            TableBackedLake(data.lake_files()).read(), data.file_ledger()
        )
    )


def create_warehouse(
    spark: SparkSession, output_dir: str | None, catalog: Catalog | None = None
) -> Warehouse:
    """Create a warehouse for a run's output tables, defaulting to a scratch path."""
    root = output_dir or new_scratch_path(spark, "warehouse")
    log.info("storing tables in %s", root)
    return Warehouse(spark, root, catalog=catalog)


def restore_warehouse(
    data: Dataset, output_dir: str | None, *tables: str, catalog: Catalog | None = None
) -> Warehouse:
    """Create a warehouse with copies of the given dataset tables. Tables missing from the dataset start empty."""
    warehouse = create_warehouse(data.spark, output_dir, catalog)
    for name in filter(data.has, tables):
        data.copy_to(warehouse, name)
    return warehouse


def restore_lake(data: Dataset, root: str | None = None) -> FolderLake:
    """Write the dataset's lake files to the file system, defaulting to a temporary directory."""
    lake = FolderLake(data.spark, root or create_temp_dir(data.spark, "lake"))
    lake.write(data.lake_files())
    return lake


def restore_suppression_list(data: Dataset) -> DataFrame:
    """Write the dataset's suppression list to CSV and read it back with the same reader the jobs use."""
    csv_path = f"{create_temp_dir(data.spark, 'suppression')}/suppressed_users.csv"
    write_suppression_list(data.suppressed_users(), csv_path)
    return read_suppression_list(data.spark, csv_path)
