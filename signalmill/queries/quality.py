"""Data quality checks and load monitoring."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.operators import monitoring, quality
from signalmill.operators.backlog import file_outcomes
from signalmill.operators.feed import run_polls
from signalmill.operators.staging import stage_events
from signalmill.plans.models import FACT, RAW, preview_models
from signalmill.queries.common import (
    SNAPSHOT,
    enriched_events,
    create_warehouse,
    parse_pending_files,
)
from signalmill.settings import Settings
from signalmill.sources.dataset import Dataset


def _build_tables_to_check(
    spark: SparkSession, data_dir: str, settings: Settings, *reused: str
) -> quality.Tables:
    dataset = Dataset.of(spark, data_dir)
    tables = preview_models(
        dataset.raw_events(), dataset.suppressed_users(), settings, reused
    )
    return tables | {
        RAW: dataset.raw_events(for_parsing=False),
        "file_ledger": dataset.file_ledger(),
    }


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT,
) -> DataFrame:
    """Run every declared check on the raw table, the suppression list and the models, and publish the report."""
    report = quality.quality_report(
        _build_tables_to_check(spark, data_dir, settings, "dim_users", FACT)
    )
    return create_warehouse(spark, output_dir).publish("quality_report", report)


def check_not_null(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """List the rows that fail a not-null check, so that they can be repaired."""
    return quality.null_values(
        _build_tables_to_check(spark, data_dir, settings, "dim_users"),
        quality.DECLARED_CHECKS,
    )


def check_unique(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """List duplicate values in primary keys and other common join keys."""
    return quality.repeated_values(
        _build_tables_to_check(spark, data_dir, settings), quality.ADVISORY_CHECKS
    )


def check_relationships(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """List orphaned fact keys, unknown suppressed user ids, and loaded files missing from the ledger."""
    return quality.orphan_values(
        _build_tables_to_check(spark, data_dir, settings, FACT), quality.ADVISORY_CHECKS
    )


def check_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Check how long ago the raw table was last loaded, overall and for each org."""
    return monitoring.check_freshness(
        Dataset.of(spark, data_dir).raw_events(for_parsing=False), settings.as_of
    )


def org_flow_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each org's ingestion bottleneck: the feed, a bad file, or the loader's backlog."""
    dataset = Dataset.of(spark, data_dir)
    polls = run_polls(dataset.feed_pages(), dataset.ingest_checkpoints())
    return monitoring.org_flow_status(
        polls,
        file_outcomes(parse_pending_files(dataset)),
        check_freshness(spark, data_dir),
    )


def fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw events by load date: included in the fact table, or dropped for a missing key."""
    return monitoring.fact_coverage(enriched_events(Dataset.of(spark, data_dir)))


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from event time to load time, to evaluate the load schedule and the lookback window."""
    return monitoring.load_lag_profile(
        stage_events(Dataset.of(spark, data_dir).raw_events())
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON payloads by event type to detect schema drift: added fields, removed fields and type changes."""
    return monitoring.payload_field_profile(Dataset.of(spark, data_dir).raw_events())
