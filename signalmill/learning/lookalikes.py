"""Lookalike scoring: find users whose repository interests are similar to a seed audience's."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from signalmill.operators.marts import build_engagement_edges
from signalmill.operators.skew import look_up
from signalmill.scratch import materialize

_L2_NORM = "sqrt(sum(pow(weight, 2)))"


def lookalike_scores(fact: DataFrame, seed_users: DataFrame) -> DataFrame:
    """Score each engaged non-seed user by cosine similarity to the seed audience's per-repository engagement.

    Each seed user's vector is L2-normalised first so that highly active users don't dominate. Users are
    compared only with the aggregated audience profile, never pairwise.
    """
    edges = materialize(build_engagement_edges(fact, "engagement_score"))
    seed_users = materialize(seed_users.select("user_id"))
    norms = (
        edges.groupBy("user_id")
        .agg(expr(f"{_L2_NORM} AS length"))
        .join(seed_users, "user_id", "left_semi")
    )
    seed_edges = look_up(edges, norms, "user_id", spread_by="repo_id")
    profile = materialize(
        seed_edges.groupBy("repo_id").agg(expr("sum(weight / length) AS interest"))
    )
    profile_norm = profile.agg(expr("sqrt(sum(pow(interest, 2)))")).first()[0] or 1.0
    cosine = expr(f"coalesce(sum(weight * interest), 0) / {_L2_NORM}") / profile_norm
    return (
        look_up(edges, profile, "repo_id", spread_by="user_id", how="left")
        .groupBy("user_id")
        .agg(cosine.alias("similarity"), count("interest").alias("shared_repos"))
        .join(seed_users, "user_id", "left_anti")
    )
