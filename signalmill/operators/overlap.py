"""Exact audience overlap between repositories, without generating every repository pair for each user.

An account that is active in half of all repositories would pair them all. But if a pair needs ``n``
shared users, each repository can exclude its ``n - 1`` highest-degree users: a qualifying pair
still shares one of the remaining *prefix* users (the prefix filter of Chaudhuri, Ganti and Kaushik, ICDE 2006).
Only prefix users generate candidate pairs. The excluded users are then checked against those candidates alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, row_number

from signalmill.operators.skew import look_up
from signalmill.scratch import materialize

# Candidate generation is sharded across tasks for users with more repositories than this.
REPOS_PER_SHARD = 256


def repo_audience_overlap(
    edges: DataFrame, min_shared: int = 3, repos_per_shard: int = REPOS_PER_SHARD
) -> DataFrame:
    """Find repository pairs with at least ``min_shared`` common users, given distinct ``(user_id, repo_id)`` edges."""
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; one shared user would pair nearly everything"
        )
    edges = materialize(edges.select("user_id", "repo_id"))
    user_degrees = (
        edges.groupBy("user_id").agg(count("*").alias("reach")).filter("reach > 1")
    )
    eligible_edges = materialize(
        look_up(edges, user_degrees, "user_id", spread_by="repo_id")
    )

    degree_window = Window.partitionBy("repo_id").orderBy(desc("reach"), "user_id")
    excluded_users = (
        eligible_edges.withColumn("place", row_number().over(degree_window))
        .filter(col("place") < min_shared)
        .groupBy("repo_id")
        .agg(collect_list("user_id").alias("aside"))
    )
    repos = materialize(
        excluded_users.join(
            edges.groupBy("repo_id").agg(count("*").alias("users")), "repo_id"
        )
    )
    prefix_edges = look_up(
        eligible_edges, repos, "repo_id", spread_by="user_id"
    ).filter("NOT array_contains(aside, user_id)")

    pairs = _count_pairs(prefix_edges, repos_per_shard)
    for side, other_side in ("ab", "ba"):
        repo_details = repos.toDF(f"repo_{side}", f"aside_{side}", f"users_{side}")
        pairs = look_up(
            materialize(pairs),
            repo_details,
            f"repo_{side}",
            spread_by=f"repo_{other_side}",
        )
    # A user excluded from one repository's prefix is shared if they have an edge to the other repository.
    return (
        pairs.selectExpr("*", "explode(array_union(aside_a, aside_b)) AS user_id")
        .selectExpr(
            "*", "if(array_contains(aside_a, user_id), repo_b, repo_a) AS repo_id"
        )
        .join(eligible_edges, ["user_id", "repo_id"], "left")
        .groupBy("repo_a", "repo_b", "users_a", "users_b")
        .agg((F.max("proposers") + count("reach")).alias("shared_users"))
        .filter(col("shared_users") >= min_shared)
        .selectExpr(
            "repo_a",
            "repo_b",
            "shared_users",
            "users_a",
            "users_b",
            "shared_users / (users_a + users_b - shared_users) AS jaccard",
        )
    )


def _count_pairs(prefix_edges: DataFrame, repos_per_shard: int) -> DataFrame:
    """Return the repository pairs that share a prefix user, with the number of such users in ``proposers``."""
    num_shards = f"ceil(reach / {repos_per_shard})"
    sharded = prefix_edges.selectExpr(
        "user_id",
        f"pmod(xxhash64(repo_id), {num_shards}) AS shard",
        "repo_id AS repo_b",
    )
    replicated = prefix_edges.selectExpr(
        "user_id",
        f"explode(sequence(0, {num_shards} - 1)) AS shard",
        "repo_id AS repo_a",
    )
    return (
        replicated.join(sharded, ["user_id", "shard"])
        .filter("repo_a < repo_b")
        .groupBy("repo_a", "repo_b")
        .agg(count("*").alias("proposers"))
    )
