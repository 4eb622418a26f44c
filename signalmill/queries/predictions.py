"""Predictions, segments and recommendations from models trained on engagement data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from signalmill.learning import automation, propensity, recommendations, segments
from signalmill.operators.audiences import unsuppressed_totals
from signalmill.queries.common import enriched_events, event_fact, create_warehouse
from signalmill.sources.dataset import Dataset

# Default training cutoff. Models train on earlier data, which holds out the last month for evaluation.
SCORING_DATE = date(2025, 3, 1)


def engagement_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_date: date = SCORING_DATE,
) -> DataFrame:
    """Predict each unsuppressed user's probability of a meaningful action in the 14 days from the scoring date."""
    dataset = Dataset.of(spark, data_dir)
    daily_totals = unsuppressed_totals(
        event_fact(dataset), dataset.suppressed_users(), "event_date"
    )
    model_location = create_warehouse(spark, output_dir).location("propensity_model")
    return propensity.engagement_propensity(daily_totals, scoring_date, model_location)


def automation_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unlisted automated accounts, using the suppression list as training labels."""
    dataset = Dataset.of(spark, data_dir)
    return automation.automation_likelihood(
        enriched_events(dataset), dataset.suppressed_users()
    )


def user_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster unsuppressed users into five segments by activity, and publish each segment's size and mean profile."""
    dataset = Dataset.of(spark, data_dir)
    segmentation = segments.segment_users(
        unsuppressed_totals(
            event_fact(dataset), dataset.suppressed_users(), "event_type"
        )
    )
    mean_profile_map = map_from_arrays(
        lit(list(segments.PROFILE_DIMENSIONS)), "mean_profile"
    )
    create_warehouse(spark, output_dir).publish(
        "segments", segmentation.segments.withColumn("mean_profile", mean_profile_map)
    )
    return segmentation.members


def repo_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_date: date = SCORING_DATE,
) -> DataFrame:
    """Publish five recommended repositories that each unsuppressed user has not yet engaged with.

    Only activity before the scoring date is used.
    """
    dataset = Dataset.of(spark, data_dir)
    history = event_fact(dataset).filter(col("event_date") < scoring_date)
    recommended_repos = recommendations.repo_recommendations(
        unsuppressed_totals(history, dataset.suppressed_users(), "repo_id")
    )
    return create_warehouse(spark, output_dir).publish(
        "repo_recommendations", recommended_repos
    )
