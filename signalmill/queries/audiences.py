"""Queries for audiences, the suppression list, and audience tuning metrics."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from signalmill.functions.lake_paths import path_org
from signalmill.operators import audience_tuning, audiences
from signalmill.operators.staging import enrichment_columns, stage_events
from signalmill.plans.delivery import publish_audience_changes
from signalmill.plans.models import HIGH_INTENT, NEWLY_ENGAGED, SEED
from signalmill.queries.common import (
    SNAPSHOT,
    enriched_events,
    event_fact,
    create_warehouse,
    restore_suppression_list,
)
from signalmill.scratch import spool
from signalmill.settings import Settings
from signalmill.sources.dataset import Dataset

log = logging.getLogger(__name__)


def _activity(data: Dataset, settings: Settings) -> DataFrame:
    return audiences.user_activity(enriched_events(data, settings), settings)


def _materialize_events(data: Dataset, settings: Settings) -> DataFrame:
    """Materialize the event columns that audiences need, to avoid reparsing payloads on each pass."""
    return spool(
        enriched_events(data, settings).drop("event_id", "repo_source", "payload")
    )


def load_suppression_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the suppression list from CSV into a typed table and warn about rows with a null ``user_id``."""
    warehouse = create_warehouse(spark, output_dir)
    suppressed = warehouse.publish(
        SEED, restore_suppression_list(Dataset.of(spark, data_dir))
    )
    null_id_count = suppressed.filter("user_id IS NULL").count()
    log.log(
        logging.WARNING if null_id_count else logging.INFO,
        "%d suppression rows lack a user_id",
        null_id_count,
    )
    return suppressed


def suppression_list_audit(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Find suppression list entries that have no effect or may have the wrong user ID."""
    data = Dataset.of(spark, data_dir)
    return audience_tuning.suppression_audit(
        _materialize_events(data, settings), data.suppressed_users(), settings
    )


def user_window_totals(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Aggregate each user's activity over the audience window."""
    return audiences.user_window_totals(
        event_fact(Dataset.of(spark, data_dir), settings), settings
    )


def high_intent_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT,
) -> DataFrame:
    """Publish the unsuppressed users who meet the score or meaningful-action threshold within the window."""
    data = Dataset.of(spark, data_dir)
    members = audiences.high_intent_users(
        _activity(data, settings), data.suppressed_users(), settings
    )
    return create_warehouse(spark, output_dir).publish(HIGH_INTENT, members)


def newly_engaged_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT,
) -> DataFrame:
    """Publish the unsuppressed users whose first event is recent."""
    data = Dataset.of(spark, data_dir)
    members = audiences.newly_engaged_users(
        _activity(data, settings), data.suppressed_users(), settings
    )
    return create_warehouse(spark, output_dir).publish(NEWLY_ENGAGED, members)


def org_high_intent_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT,
) -> DataFrame:
    """Publish a high-intent audience per org, using only the events from that org's files."""
    data = Dataset.of(spark, data_dir)
    events = stage_events(data.raw_events()).selectExpr(
        f"{path_org('ingested_file')} AS org", *enrichment_columns(settings.weights)
    )
    activity = audiences.user_activity(events.dropna(subset="org"), settings, "org")
    members = audiences.high_intent_users(
        activity, data.suppressed_users(), settings, "org"
    )
    return create_warehouse(spark, output_dir).publish(
        "aud_org_high_intent_users", members.drop("audience_generated_at")
    )


def lapsed_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT,
) -> DataFrame:
    """Publish the win-back audience: previously highly engaged users who have been inactive for a full window."""
    data = Dataset.of(spark, data_dir)
    members = audiences.lapsed_users(
        _activity(data, settings), data.suppressed_users(), settings
    )
    return create_warehouse(spark, output_dir).publish("aud_lapsed_users", members)


def audience_diagnostics(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Diagnose a small audience by counting the users excluded by the window, the thresholds and suppression."""
    data = Dataset.of(spark, data_dir)
    return audience_tuning.audience_diagnostics(
        _activity(data, settings), data.suppressed_users(), settings
    )


def audience_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Compute the high-intent audience size for a grid of windows and thresholds."""
    data = Dataset.of(spark, data_dir)
    return audience_tuning.threshold_sweep(
        event_fact(data, settings), data.suppressed_users(), settings
    )


def audience_membership_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT,
    first_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Backfill daily high-intent membership from ``first_date`` and return each user's entry and exit dates."""
    data = Dataset.of(spark, data_dir)
    return audience_tuning.membership_history(
        event_fact(data, settings), data.suppressed_users(), settings, first_date
    )


def audience_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT,
    days: int = 7,
) -> DataFrame:
    """Publish audience additions and removals relative to what a run ``days`` days ago would have delivered."""
    data = Dataset.of(spark, data_dir)
    warehouse = create_warehouse(spark, output_dir)
    events = _materialize_events(data, settings)
    suppressed = data.suppressed_users()

    def build_audiences(
        loaded_events: DataFrame, run_settings: Settings
    ) -> dict[str, DataFrame]:
        activity = audiences.user_activity(loaded_events, run_settings)
        return {
            "high_intent": audiences.high_intent_users(
                activity, suppressed, run_settings
            ),
            "newly_engaged": audiences.newly_engaged_users(
                activity, suppressed, run_settings
            ),
        }

    prior_settings = replace(settings, as_of=settings.days_ago(days))
    prior_audiences = build_audiences(
        events.filter(col("loaded_at") <= lit(prior_settings.as_of)), prior_settings
    )
    warehouse.table("delivered_audiences").replace(
        audiences.audience_members(prior_audiences)
    )
    return publish_audience_changes(build_audiences(events, settings), warehouse)


def audience_holdout_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT,
    campaign: str = "high-intent-outreach",
    control_share: float = 0.1,
) -> DataFrame:
    """Assign a deterministic random sample of the high-intent audience to a control group to measure campaign lift."""
    data = Dataset.of(spark, data_dir)
    members = audiences.high_intent_users(
        _activity(data, settings), data.suppressed_users(), settings
    )
    return audiences.assign_holdout(members, campaign, control_share)
