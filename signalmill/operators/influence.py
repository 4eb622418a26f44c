"""Influence: weighted PageRank on the graph of users and repositories.

Links only join users to repositories, so one pass goes from repositories to users and back, and only
the repositories' values are kept. With momentum (Polyak, 1964) a pass cuts the error to about a third,
where a plain one would leave 72%. Values are multiplied by the number of nodes until the very end.
"""

import math
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from signalmill.operators.skew import look_up
from signalmill.scratch import materialize, spool

LINKS_PER_SHARD = 100_000


class _ShardedAdjacency:
    """The links as seen from one kind of node, laid out once so that a pass shuffles values and no links.

    A busy node's links are split into shards. A lost block of the cache is rebuilt from the spooled links.
    """

    def __init__(
        self,
        links: DataFrame,
        sender: str,
        receiver: str,
        damping: float,
        links_per_shard: int,
    ) -> None:
        self._damping = damping
        self._sizes = [
            expr("sum(weight) AS total_weight"),
            expr(f"ceil(count(*) / {links_per_shard}) AS shards"),
        ]
        directed = links.selectExpr(
            f"{sender} AS node", f"{receiver} AS receiver", "weight"
        )
        self.senders = directed.groupBy("node").agg(*self._sizes)
        self._links = (
            look_up(directed, self.senders, "node", spread_by="receiver")
            .selectExpr(
                "node",
                "pmod(xxhash64(receiver), shards) AS shard",
                "receiver",
                "weight",
            )
            .repartition("node", "shard")
            .sortWithinPartitions("node", "shard")
            .persist()
        )

    def send(self, senders: DataFrame) -> DataFrame:
        """The ``value`` that the rule gives each receiver. The result can be sent back the other way."""
        sent = senders.selectExpr(
            "node",
            "explode(sequence(0, shards - 1)) AS shard",
            "value / total_weight AS sent",
        )
        value = (1 - self._damping) + self._damping * expr("sum(weight * sent)")
        received = self._links.join(sent, ["node", "shard"]).groupBy(
            col("receiver").alias("node")
        )
        return received.agg(*self._sizes, value.alias("value"))

    def close(self) -> None:
        """Free the cache."""
        self._links.unpersist()


def influence_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.005,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """``influence`` of every node of the distinct ``(user_id, repo_id, weight)`` links, summing to 1.

    Every single value is within the relative ``tolerance`` of the exact solution.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance above 0")
    links = spool(links.select("user_id", "repo_id", "weight"))
    with (
        closing(
            _ShardedAdjacency(links, "user_id", "repo_id", damping, links_per_shard)
        ) as to_repos,
        closing(
            _ShardedAdjacency(links, "repo_id", "user_id", damping, links_per_shard)
        ) as to_users,
    ):
        # A repository's ``floor`` is what it gets when its users have only their base value. If no residual
        # exceeds some share of its floor, no value is further than that share from the solution.
        floors = to_repos.send(to_repos.senders.withColumn("value", lit(1 - damping)))
        start = col("value") / (1 - damping**2)
        repos = materialize(
            floors.withColumns(
                {"floor": col("value"), "value": start, "previous": start}
            )
        )
        while True:
            users = to_users.send(repos)
            repos = materialize(_with_target(repos, to_repos.send(users)))
            if repos.filter(expr("abs(target - value) / floor") > tolerance).isEmpty():
                break
            repos = repos.withColumns(
                {"previous": col("value"), "value": _next_value(damping)}
            ).drop("target")

        columns = ["node AS node_id", "total_weight", "value"]
        both = users.selectExpr("'user' AS node_type", *columns).union(
            repos.selectExpr("'repo'", *columns)
        )
        nodes = materialize(both)
    return nodes.withColumn("influence", try_divide("value", lit(nodes.count()))).drop(
        "value"
    )


def _next_value(damping: float) -> Column:
    """A step towards the target with the best step size and momentum for eigenvalues up to damping squared."""
    root = math.sqrt(1 - damping**2)
    step = 4 / (1 + root) ** 2
    momentum = ((1 - root) / (1 + root)) ** 2
    return (
        col("value")
        + step * expr("target - value")
        + momentum * expr("value - previous")
    )


def _with_target(repos: DataFrame, received: DataFrame) -> DataFrame:
    """Add the value that the rule now asks for. Unlike a join, this keeps size estimates from compounding."""
    both = repos.unionByName(
        received.selectExpr("node", "value AS target"), allowMissingColumns=True
    )
    return both.groupBy("node").agg(
        *(F.max(column).alias(column) for column in both.columns if column != "node")
    )
