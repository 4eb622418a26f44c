"""Queries that build individual staging and star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.operators import marts, profiles, staging
from signalmill.plans.models import BY_DATE, FACT
from signalmill.queries.common import SNAPSHOT, enriched_events, create_warehouse
from signalmill.settings import Settings
from signalmill.sources.dataset import Dataset


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, cast and normalise the timestamp, user, repository and type of every raw event."""
    return staging.stage_events(Dataset.of(spark, data_dir).raw_events())


def enrich_events(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Add the event date, meaningful-action flag and weight to every staged event."""
    return enriched_events(Dataset.of(spark, data_dir), settings)


def dim_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the user dimension: a login and the first and last event timestamps per user."""
    return create_warehouse(spark, output_dir).publish(
        "dim_users", marts.dim_users(enrich_events(spark, data_dir))
    )


def dim_repos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the repository dimension: all distinct (id, name) pairs."""
    return create_warehouse(spark, output_dir).publish(
        "dim_repos", marts.dim_repos(enrich_events(spark, data_dir))
    )


def dim_event_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the event-type dimension: every observed type with its meaningful-action flag and weight."""
    event_types = marts.dim_event_types(enrich_events(spark, data_dir))
    return create_warehouse(spark, output_dir).publish("dim_event_types", event_types)


def engagement_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT,
) -> DataFrame:
    """Publish the daily fact table: event counts and score per date, user, repository and event type."""
    fact = marts.engagement_fact(
        enrich_events(spark, data_dir, settings), settings.as_of
    )
    return create_warehouse(spark, output_dir).publish(FACT, fact, BY_DATE)


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of repository names so reports can resolve renames."""
    return profiles.build_name_history(
        stage_events(spark, data_dir), "repo_id", "repo_source"
    )


def user_login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of user logins for point-in-time lookups of a login's owner."""
    return profiles.build_name_history(
        stage_events(spark, data_dir), "user_id", "user_login"
    )


def user_current_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an outreach profile per user: current login, lifetime engagement and top repository."""
    return profiles.user_current_profile(enrich_events(spark, data_dir))
