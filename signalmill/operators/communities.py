"""Community detection using connected components of the user-repository graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from signalmill.operators.components import EDGES_IN_MEMORY, connected_components
from signalmill.operators.skew import join_totals, look_up
from signalmill.scratch import materialize


def engagement_communities(
    links: DataFrame, edges_in_memory: int = EDGES_IN_MEMORY
) -> DataFrame:
    """Return the community id and size for each user and repository in the ``(user_id, repo_id)`` links."""
    links = materialize(links.select("user_id", "repo_id"))
    # A repository only connects its users, so its minimum user id can represent it in the graph.
    representatives = links.groupBy("repo_id").agg(F.min("user_id").alias("parent"))
    edges = join_totals(links, representatives, "repo_id").selectExpr(
        "user_id AS node", "parent"
    )

    users = links.selectExpr(
        "'user' AS node_type", "user_id AS node_id", "user_id AS node"
    ).distinct()
    repos = representatives.selectExpr(
        "'repo' AS node_type", "repo_id AS node_id", "parent AS node"
    )
    members = materialize(
        users.unionByName(repos)
        .join(connected_components(edges, edges_in_memory), "node", "left")
        .selectExpr("node_type", "node_id", "coalesce(parent, node) AS community_id")
    )
    community_sizes = members.groupBy("community_id").agg(
        expr("count_if(node_type = 'user') AS community_users"),
        expr("count_if(node_type = 'repo') AS community_repos"),
    )
    members_with_sizes = look_up(
        members, community_sizes, "community_id", spread_by="node_id"
    )
    return members_with_sizes.select(
        *members.columns, "community_users", "community_repos"
    )
