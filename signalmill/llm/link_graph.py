"""Trust and distrust propagation over the site link graph, using only DataFrame functions.

Trust is personalised PageRank from trusted seeds (Gyongyi et al., VLDB 2004). Distrust is the same random walk from
blocked seeds over reversed edges (Krishnan and Raj, AIRWeb 2006), since a site controls its outbound links but not
its inbound links. Each seed starts with unit mass, so scores do not shrink as the graph grows.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, pmod, when, xxhash64

from signalmill.frames import union_all
from signalmill.llm.web import extract_host, extract_linked_hosts, normalise_host
from signalmill.scratch import spool

_SITE_KEY = ["trusted", "site"]
_SHARD_KEY = [*_SITE_KEY, "shelf"]


@dataclass(frozen=True)
class RandomWalkConfig:
    """Random walk settings. A site retains ``1 - damping`` of its incoming mass and propagates the rest.

    The walk converges when an iteration's total trust and total distrust are each at most ``tolerance``. Even if all
    residual mass flowed to one site, its score would be underestimated by less than ``tolerance``.
    """

    damping: float = 0.85
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "the walk ends only with a damping below 1 and a positive tolerance"
            )


def site_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``(source, target)`` site links from each page's ``url`` and ``html``, excluding self-links."""
    anchors_df = pages.select(
        normalise_host(extract_host(col("url"))).alias("source"),
        explode(extract_linked_hosts(col("html"))).alias("host"),
    )
    links_df = anchors_df.select("source", normalise_host(col("host")).alias("target"))
    return links_df.filter("source != target AND '' NOT IN (source, target)").distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: RandomWalkConfig = RandomWalkConfig()
) -> DataFrame:
    """Return ``site``, ``trust`` and ``distrust`` for every site reached from the ``(site, trusted)`` seeds.

    Outgoing mass from dangling nodes is dropped. Seeds are deduplicated; ``links`` must already be distinct.
    Edges are partitioned and cached once, so each iteration shuffles only the site scores.
    """
    # Salt each site's edges across shards to mitigate skew: one site may account for a third of all links.
    salt = pmod(
        xxhash64("next_site"),
        lit(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    bidirectional_expr = "stack(2, true, source, target, false, target, source) AS (trusted, site, next_site)"
    transitions_df = spool(
        links.selectExpr(bidirectional_expr).withColumn("shelf", salt)
    )
    out_degrees_df = spool(
        transitions_df.groupBy(_SHARD_KEY)
        .count()
        .groupBy(_SITE_KEY)
        .agg(F.sum("count").alias("degree"), collect_list("shelf").alias("shelves"))
    )

    frontiers = [
        spool(seeds.select(_SITE_KEY).dropna().distinct().withColumn("mass", lit(1.0)))
    ]
    with _cache_transitions(transitions_df) as cached_df:
        while _residual_mass(frontiers[-1]) > config.tolerance:
            frontiers.append(
                spool(
                    _propagate_mass(
                        frontiers[-1], out_degrees_df, cached_df, config.damping
                    )
                )
            )

    retained_mass = col("mass") * (1 - config.damping)
    return (
        union_all(frontiers)
        .groupBy("site")
        .agg(
            F.sum(when(col("trusted"), retained_mass).otherwise(0)).alias("trust"),
            F.sum(when(col("trusted"), 0).otherwise(retained_mass)).alias("distrust"),
        )
    )


@contextmanager
def _cache_transitions(steps: DataFrame) -> Iterator[DataFrame]:
    """Cache the spooled transitions, partitioned and sorted by join key. Lost blocks are recomputed from storage."""
    cached_df = (
        steps.repartition(*_SHARD_KEY).sortWithinPartitions(*_SHARD_KEY).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def _residual_mass(frontier: DataFrame) -> float:
    """Return the larger of the total trust mass and total distrust mass in ``frontier``."""
    totals_df = frontier.agg(
        *(
            F.sum(when(col("trusted") == trusted, col("mass")))
            for trusted in (True, False)
        )
    )
    return max(total or 0.0 for total in totals_df.first())


def _propagate_mass(
    frontier: DataFrame, out_degrees: DataFrame, steps: DataFrame, damping: float
) -> DataFrame:
    """Run one iteration and return the ``mass`` each site receives from the sites in ``frontier``."""
    return (
        frontier.join(out_degrees, _SITE_KEY)
        .selectExpr(
            *_SITE_KEY,
            f"{damping}D * mass / degree AS share",
            "explode(shelves) AS shelf",
        )
        .join(steps, _SHARD_KEY)
        .groupBy("trusted", col("next_site").alias("site"))
        .agg(F.sum("share").alias("mass"))
    )
