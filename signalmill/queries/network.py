"""Graph queries over unsuppressed users and the repositories they engage with."""

from pyspark.sql import DataFrame, SparkSession

from signalmill.learning.lookalikes import lookalike_scores
from signalmill.operators import communities, influence, overlap
from signalmill.operators.audiences import (
    meets_intent_threshold,
    suppress_users,
    user_window_totals,
)
from signalmill.operators.marts import build_engagement_edges, sum_measures
from signalmill.queries.common import SNAPSHOT, event_fact
from signalmill.scratch import spool
from signalmill.settings import Settings
from signalmill.sources.dataset import Dataset


def _links(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    dataset = Dataset.of(spark, data_dir)
    return suppress_users(
        build_engagement_edges(event_fact(dataset), measure), dataset.suppressed_users()
    )


def repo_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of repositories with at least three meaningfully engaged users in common."""
    return overlap.repo_audience_overlap(
        _links(spark, data_dir, "meaningful_events_count")
    )


def engagement_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users and repositories into connected components of the meaningful engagement graph."""
    return communities.engagement_communities(
        _links(spark, data_dir, "meaningful_events_count")
    )


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users and repositories by graph centrality, using engagement scores as edge weights."""
    return influence.influence_rank(_links(spark, data_dir, "engagement_score"))


def lookalike_audience(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT
) -> DataFrame:
    """Score users outside the high-intent audience by their similarity to its members."""
    dataset = Dataset.of(spark, data_dir)
    fact = spool(
        sum_measures(event_fact(dataset, settings), "user_id", "repo_id", "event_date")
    )
    seed_users = suppress_users(
        user_window_totals(fact, settings).filter(meets_intent_threshold(settings)),
        dataset.suppressed_users(),
    )
    return suppress_users(
        lookalike_scores(fact, seed_users), dataset.suppressed_users()
    )
