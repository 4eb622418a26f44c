"""Business reports: rankings, activity over time, and approximate metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.operators import behaviour, reports, sketches
from signalmill.operators.audiences import (
    flag_suppressed,
    suppress_users,
    user_activity,
    user_window_totals,
)
from signalmill.operators.marts import dim_repos, sum_measures, with_fact_measures
from signalmill.operators.staging import stage_events
from signalmill.queries.common import (
    SNAPSHOT,
    enriched_events,
    event_fact,
    create_warehouse,
)
from signalmill.scratch import materialize
from signalmill.settings import Settings
from signalmill.sources.dataset import Dataset


def daily_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event totals for the latest 30 dates that have data."""
    return reports.daily_event_totals(event_fact(Dataset.of(spark, data_dir)))


def top_users_by_score(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Report the top ten users by all-time engagement score."""
    return reports.top_users_by_score(
        user_activity(enriched_events(Dataset.of(spark, data_dir), settings), settings)
    )


def top_repos_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten repository names by all-time event count."""
    events = with_fact_measures(enriched_events(Dataset.of(spark, data_dir)))
    # Derive both the fact and the dimension from a single scan of the events.
    repo_totals = materialize(sum_measures(events, "repo_id", "repo_source"))
    return reports.top_repos_by_events(
        repo_totals.dropna(subset="events_count"), dim_repos(repo_totals)
    )


def top_users_per_repo(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """List each repository's top three unsuppressed users by engagement score."""
    dataset = Dataset.of(spark, data_dir)
    login_agg = F.min("user_login").alias("user_login")
    # Derive both the fact and the dimension from a single scan of the events.
    user_repo_scores = (
        with_fact_measures(enriched_events(dataset, settings))
        .groupBy("user_id", "repo_id")
        .agg(login_agg, F.sum("engagement_score").alias("engagement_score"))
    )
    unsuppressed_scores = materialize(
        suppress_users(user_repo_scores, dataset.suppressed_users())
    )
    return reports.top_users_per_repo(
        unsuppressed_scores, unsuppressed_scores.groupBy("user_id").agg(login_agg)
    )


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT,
    first_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Count daily, weekly and monthly active users, and new users, from ``first_date`` to the run date."""
    dataset = Dataset.of(spark, data_dir)
    return behaviour.rolling_active_users(
        event_fact(dataset), dataset.suppressed_users(), first_date, settings.run_date
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    dataset = Dataset.of(spark, data_dir)
    return behaviour.cohort_retention(
        enriched_events(dataset), dataset.suppressed_users()
    )


def contribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's conversion funnel from watch to discussion to pull request."""
    dataset = Dataset.of(spark, data_dir)
    return behaviour.contribution_funnel(
        enriched_events(dataset), dataset.suppressed_users()
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and score each session."""
    return behaviour.user_sessions(enriched_events(Dataset.of(spark, data_dir)))


def approx_repo_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sketches of each repository's users, and estimate its monthly and total reach from them."""
    daily_sketches = sketches.build_daily_reach_sketches(
        event_fact(Dataset.of(spark, data_dir))
    )
    return sketches.estimate_repo_reach(
        create_warehouse(spark, output_dir).publish("repo_reach_daily", daily_sketches)
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Estimate quantiles of unsuppressed users' recent activity, to set thresholds by percentile."""
    dataset = Dataset.of(spark, data_dir)
    totals = user_window_totals(event_fact(dataset, settings), settings)
    return sketches.estimate_score_quantiles(
        suppress_users(totals, dataset.suppressed_users())
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters by share of all events, as candidates for the suppression list."""
    dataset = Dataset.of(spark, data_dir)
    return flag_suppressed(
        sketches.find_heavy_users(stage_events(dataset.raw_events())),
        dataset.suppressed_users(),
    )
