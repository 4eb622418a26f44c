"""Run the daily pipeline end to end."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from signalmill.plans.ingest import ingest_feed
from signalmill.plans.load import LoadBatch, load_lake
from signalmill.plans.models import RAW, BuildResult, build_models
from signalmill.settings import Settings
from signalmill.sources.lake import FolderLake
from signalmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRun:
    """Results of the ingest, load and build jobs."""

    polls: DataFrame
    load: LoadBatch
    build: BuildResult


def run_all(
    pages: DataFrame,
    suppressed_users: DataFrame,
    lake: FolderLake,
    warehouse: Warehouse,
    settings: Settings,
) -> DailyRun:
    """Ingest the feed, load the lake and build the models. The jobs share state only through persisted data."""
    polls = ingest_feed(pages, lake, warehouse)
    load_batch = load_lake(lake, warehouse, settings.as_of)
    return DailyRun(
        polls,
        load_batch,
        build_models(warehouse.read(RAW), suppressed_users, warehouse, settings),
    )
