"""Behavioural segmentation: k-means clustering on each user's event type distribution."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, when

from signalmill.operators.skew import look_up
from signalmill.scratch import materialize
from signalmill.session import run_concurrently
from signalmill.settings import ACTION_WEIGHTS

# A profile holds a user's share of events for each meaningful type, with all remaining types grouped as OTHER.
PROFILE_DIMENSIONS = (*ACTION_WEIGHTS, "OTHER")

_DISTANCE = "sqrt(aggregate(zip_with(profile, mean_profile, (a, b) -> pow(a - b, 2)), 0D, (sum, part) -> sum + part))"


@dataclass(frozen=True)
class Segmentation:
    """``members`` holds each user's segment and centroid distance; ``segments`` holds the sizes and centroids."""

    members: DataFrame
    segments: DataFrame


def segment_users(
    fact: DataFrame, num_segments: int = 5, restarts: int = 4
) -> Segmentation:
    """Cluster users into ``num_segments`` segments, capped at the number of distinct profiles.

    Many users share a profile, so k-means runs on the distinct profiles, weighted by user count.
    The seeded restart with the lowest training cost is kept.
    """
    users = materialize(_build_profiles(fact))
    profiles = materialize(users.groupBy("profile").agg(count("*").alias("users")))
    k = min(num_segments, profiles.count())
    assignments = materialize(_cluster(profiles, k, restarts))
    nonempty_segments = {
        row.segment for row in assignments.select("segment").distinct().collect()
    }
    for segment in sorted(set(range(k)) - nonempty_segments):
        assignments = materialize(_fill_empty_segment(assignments, segment))

    segments = materialize(_summarise_segments(assignments))
    members = look_up(
        users, _with_distance(assignments, segments), "profile", spread_by="user_id"
    )
    return Segmentation(
        members.select("user_id", "events", "segment", "distance"), segments
    )


def _build_profiles(fact: DataFrame) -> DataFrame:
    category = when(
        col("event_type").isin(*ACTION_WEIGHTS), col("event_type")
    ).otherwise("OTHER")
    shares = (
        f"nvl(sum(if(part = '{name}', events_count, 0)) / sum(events_count), 0)"
        for name in PROFILE_DIMENSIONS
    )
    return (
        fact.withColumn("part", category)
        .groupBy("user_id")
        .agg(
            F.sum("events_count").alias("events"),
            expr(f"array({', '.join(shares)}) AS profile"),
        )
    )


def _cluster(profiles: DataFrame, k: int, restarts: int) -> DataFrame:
    if k < 2:
        return profiles.withColumn("segment", lit(0))
    k_means = partial(
        KMeans,
        featuresCol="profile",
        weightCol="users",
        predictionCol="segment",
        maxIter=100,
        tol=1e-3,
    )
    fit_jobs = [
        partial(k_means(k=k, seed=seed).fit, profiles) for seed in range(restarts)
    ]
    best_model = min(
        run_concurrently(profiles.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(profiles)


def _fill_empty_segment(assignments: DataFrame, segment: int) -> DataFrame:
    """Reassign the profile farthest from its centroid to a segment that k-means left empty."""
    farthest = (
        _with_distance(assignments, _summarise_segments(assignments))
        .orderBy(desc("distance"), "profile")
        .first()
    )
    is_farthest = col("profile") == lit(farthest.profile)
    return assignments.withColumn(
        "segment", when(is_farthest, segment).otherwise(col("segment"))
    )


def _summarise_segments(assignments: DataFrame) -> DataFrame:
    means = ", ".join(
        f"sum(profile[{i}] * users) / sum(users)"
        for i in range(len(PROFILE_DIMENSIONS))
    )
    return assignments.groupBy("segment").agg(
        F.sum("users").alias("size"), expr(f"array({means}) AS mean_profile")
    )


def _with_distance(assignments: DataFrame, segments: DataFrame) -> DataFrame:
    # Safe to broadcast: there is only one row per segment.
    return assignments.join(broadcast(segments), "segment").selectExpr(
        "profile", "segment", f"{_DISTANCE} AS distance"
    )
