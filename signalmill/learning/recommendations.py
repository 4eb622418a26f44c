"""Recommend unseen repositories using item-based collaborative filtering.

Each user has an anchor (``home``), their most representative repository, and contributes a weighted
co-occurrence pair (``is_tie``) between it and every other repository they engage with. The number of pairs
is therefore linear in the number of edges, whereas full co-occurrence needs all pairs of a user's repositories.
The repositories with the highest affinity to a user's anchor rank first, with popularity as the fallback.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from signalmill.operators.marts import build_engagement_edges
from signalmill.operators.skew import look_up, with_running_total
from signalmill.scratch import materialize

# If a user needs more list positions than this, generating them is split across several tasks.
_POSITIONS_PER_TASK = 10_000


def repo_recommendations(fact: DataFrame, top_k: int = 5) -> DataFrame:
    """Return up to ``top_k`` unseen repositories per user, with their rank (``place``) and ``affinity``.

    The result is exact: a user with ``n`` repositories can exclude at most ``n`` entries of a ranked list,
    so reading the first ``n + top_k`` entries is always sufficient.
    """
    edges = materialize(build_engagement_edges(fact, "events_count"))
    audiences = edges.groupBy("repo_id").agg(count("*").alias("audience"))
    # Down-weight events in popular repositories when choosing the anchor.
    anchor_expr = (
        "min_by(repo_id, struct(-weight / sqrt(sqrt(audience)), repo_id)) AS home"
    )
    enriched_edges = look_up(edges, audiences, "repo_id", spread_by="user_id")
    users = materialize(
        enriched_edges.groupBy("user_id").agg(
            expr(anchor_expr), count("*").alias("repos")
        )
    )
    # Every user reads the top of the popularity list, so spread these hot keys across tasks.
    join_keys = ["is_tie", "home", "position"]
    candidates = (
        look_up(
            _positions_needed(users, top_k),
            _ranked_lists(edges, users, audiences),
            join_keys,
            spread_by="user_id",
        )
        .groupBy("user_id", "repo_id")
        .agg(F.max("affinity").alias("affinity"))
        .join(edges, ["user_id", "repo_id"], "left_anti")
    )
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("affinity"), "repo_id")
    )
    return candidates.select(
        "user_id", rank.alias("place"), "repo_id", "affinity"
    ).filter(col("place") <= top_k)


def _ranked_lists(
    edges: DataFrame, users: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Build each anchor's co-occurrence list and the global popularity list, ranked by ``position``."""
    # Down-weight pairs from users who engage with many repositories.
    pairs = (
        look_up(edges, users, "user_id", spread_by="repo_id")
        .filter("repo_id != home")
        .selectExpr(
            "stack(2, home, repo_id, repo_id, home) AS (home, repo_id)",
            "ceil(100 / sqrt(repos - 1)) AS vote",
        )
        .groupBy("home", "repo_id")
        .agg(expr("sum(vote) / 100 AS affinity"), lit(True).alias("is_tie"))
    )
    # A negative affinity ranks the popularity fallback below every co-occurrence pair.
    popular = audiences.selectExpr(
        "repo_id", "-1 / audience AS affinity", "false AS is_tie", "0L AS home"
    )
    sort_order = [desc("affinity"), "repo_id"]
    return with_running_total(
        pairs.unionByName(popular), "position", lit(1), ["is_tie", "home"], sort_order
    )


def _positions_needed(users: DataFrame, top_k: int) -> DataFrame:
    """Generate the first ``repos + top_k`` positions of the anchor's list and the popularity list for each user."""
    depth = f"repos + {top_k}"
    return (
        users.selectExpr(
            "*", f"explode(sequence(1L, {depth}, {_POSITIONS_PER_TASK}L)) AS start"
        )
        .hint("rebalance", "user_id", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_POSITIONS_PER_TASK - 1}, {depth}))) AS position",
        )
        .selectExpr(
            "user_id", "position", "stack(2, true, home, false, 0L) AS (is_tie, home)"
        )
    )
