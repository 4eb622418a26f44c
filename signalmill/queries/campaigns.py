"""Campaign lift and attribution queries."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.operators import campaigns
from signalmill.operators.audiences import user_window_totals
from signalmill.operators.staging import enrich_events, stage_events
from signalmill.queries.common import SNAPSHOT, event_fact
from signalmill.settings import Settings
from signalmill.sources.dataset import Dataset


def _enrich_followup_events(data: Dataset, settings: Settings) -> DataFrame:
    return enrich_events(stage_events(data.followup_events()), settings.weights)


def campaign_lift(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Compute the lift of treatment over control per campaign and score band, with confidence intervals."""
    data = Dataset.of(spark, data_dir)
    baseline_totals = user_window_totals(event_fact(data, settings), settings)
    return campaigns.campaign_lift(
        data.campaign_sends(), _enrich_followup_events(data, settings), baseline_totals
    )


def campaign_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Apply last-touch attribution to meaningful events and aggregate them by campaign and day."""
    data = Dataset.of(spark, data_dir)
    return campaigns.campaign_attribution(
        data.campaign_sends(), _enrich_followup_events(data, settings)
    )
