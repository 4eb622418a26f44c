"""Tests for the ML models: accuracy on held-out data and invariants on small edge-case inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pytest

from signalmill.learning.automation import automation_likelihood
from signalmill.learning.propensity import engagement_propensity
from signalmill.learning.recommendations import repo_recommendations
from signalmill.learning.segments import PROFILE_DIMENSIONS, segment_users
from signalmill.queries import predictions
from signalmill.queries.common_sql import MODELS
from signalmill.sources.warehouse import Warehouse
from tests.builders import make_enriched_df, event, make_df, suppression_list
from tests.comparing import get_physical_plan, collect_sorted_rows, run_sql

FACT_SCHEMA = (
    "event_date date, user_id long, repo_id long, event_type string, "
    "events_count long, meaningful_events_count long, engagement_score long"
)
MARCH_START = date(2025, 3, 1)


def make_fact_row(
    user: int,
    repo: int = 1,
    kind: str = "PUSHEVENT",
    count: int = 1,
    day: date = date(2025, 2, 1),
) -> tuple:
    return day, user, repo, kind, count, count, 3 * count


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def fact(datasets) -> pd.DataFrame:
    return run_sql(f"WITH {MODELS} FROM reachable_fact", datasets["sf0.1"]).to_pandas()


def test_propensity_outperforms_recent_score_and_constant_baselines(
    spark, datasets, fact, tmp_path
):
    scored = (
        predictions.engagement_propensity(spark, datasets["sf0.1"], str(tmp_path))
        .toPandas()
        .set_index("user_id")
    )
    history = fact[fact.event_date < MARCH_START]
    recent_scores = (
        history.engagement_score.where(history.event_date >= date(2025, 2, 15), 0)
        .groupby(history.user_id)
        .sum()
    )
    engaged = fact[
        fact.event_date.between(MARCH_START, date(2025, 3, 14))
        & (fact.meaningful_events_count > 0)
    ]
    assert scored.recent_score.to_dict() == recent_scores.to_dict()
    assert (scored.engaged == scored.index.isin(engaged.user_id)).all()
    assert area_under_roc(scored.probability, scored.engaged) > area_under_roc(
        scored.recent_score, scored.engaged
    )
    assert (
        (scored.probability - scored.engaged) ** 2
    ).mean() < 0.9 * scored.engaged.var()
    assert (tmp_path / "propensity_model").is_dir()


def test_propensity_saves_and_uses_constant_model_with_insufficient_training_data(
    spark, tmp_path
):
    rows = [
        make_fact_row(1),
        make_fact_row(2),
        make_fact_row(3),
        make_fact_row(1, day=date(2025, 2, 20)),
    ]
    for version in ("v1", "v2"):
        scored_df = engagement_propensity(
            make_df(spark, rows, FACT_SCHEMA), MARCH_START, str(tmp_path)
        )
        assert [row.probability for row in scored_df.collect()] == pytest.approx(
            [0.4] * 3
        )
        assert (tmp_path / version / "metadata").is_dir()


def test_propensity_has_no_future_data_leakage(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        make_fact_row(
            rng.randrange(150), day=MARCH_START + timedelta(days=rng.randint(-50, 20))
        )
        for _ in range(700)
    ]

    def predict_probabilities(fact_rows: list[tuple]) -> dict:
        scored_df = engagement_propensity(
            make_df(spark, fact_rows, FACT_SCHEMA), MARCH_START, str(tmp_path / "model")
        )
        return dict(collect_sorted_rows(scored_df, "user_id", "probability"))

    with_future_data = predict_probabilities(rows)
    assert len(set(with_future_data.values())) > 100
    assert with_future_data == pytest.approx(
        predict_probabilities([row for row in rows if row[0] < MARCH_START]), abs=1e-9
    )


def test_out_of_fold_automation_likelihood_outperforms_event_count_baseline(
    spark, datasets
):
    scored = predictions.automation_likelihood(spark, datasets["sf0.1"]).toPandas()
    assert (
        scored.user_id.is_unique
        and (scored.fold == scored.user_id % 5).all()
        and scored.listed.sum() > 50
    )
    assert (
        area_under_roc(scored.likelihood, scored.listed)
        > area_under_roc(scored.events, scored.listed) + 0.15
    )


def test_automation_likelihood_has_no_label_leakage_within_fold(spark):
    rng = random.Random(2)
    event_types = ["PushEvent", "CreateEvent", "WatchEvent"]
    events_df = make_enriched_df(
        spark,
        [
            event(event_id, rng.randrange(-50, 50), kind=rng.choice(event_types))
            for event_id in range(600)
        ],
    )

    def score_fold_zero(*extra_suppressed_ids: int) -> dict:
        scored_df = automation_likelihood(
            events_df,
            suppression_list(spark, *range(1, 40, 2), *extra_suppressed_ids),
            folds=2,
        )
        return dict(
            collect_sorted_rows(scored_df.where("fold = 0"), "user_id", "likelihood")
        )

    assert score_fold_zero() == pytest.approx(score_fold_zero(-4, 2, 8, 10), abs=1e-9)


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(
    spark, datasets, fact, tmp_path
):
    members = (
        predictions.user_segments(spark, datasets["sf0.1"], str(tmp_path))
        .toPandas()
        .sort_values("user_id")
    )
    dimensions = fact.event_type.where(
        fact.event_type.isin(PROFILE_DIMENSIONS), "OTHER"
    )
    profiles = pd.crosstab(
        fact.user_id, dimensions, fact.events_count, aggfunc="sum", normalize="index"
    ).to_numpy()

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [profiles[labels == label].mean(0) for label in np.unique(labels)]
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    def compute_kmeans_inertia(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(5, size=len(profiles))
        for _ in range(60):
            labels = compute_centroid_distances(labels).argmin(1)
        return (compute_centroid_distances(labels).min(1) ** 2).sum()

    centroid_distances = compute_centroid_distances(members.segment.to_numpy())
    assert members.distance.to_numpy() == pytest.approx(
        centroid_distances[np.arange(len(members)), members.segment]
    )
    assert (centroid_distances.argmin(1) == members.segment).mean() > 0.99
    assert (members.distance**2).sum() < 1.1 * min(
        map(compute_kmeans_inertia, range(10))
    )
    segments_df = Warehouse(spark, str(tmp_path)).read("segments")
    assert (
        dict(collect_sorted_rows(segments_df, "segment", "size"))
        == members.segment.value_counts().to_dict()
    )


@pytest.mark.parametrize("different_profiles", [0, 1, 3, 5, 6])
def test_segment_count_is_distinct_profile_count_capped_at_five(
    spark, different_profiles
):
    event_types = PROFILE_DIMENSIONS[:different_profiles]
    rows = [
        make_fact_row(100 * i + user, kind=event_type, count=user + 1)
        for i, event_type in enumerate(event_types)
        for user in range(4)
    ]
    members = segment_users(
        make_df(spark, rows, FACT_SCHEMA), restarts=1
    ).members.collect()
    assert {row.segment for row in members} == set(range(min(5, different_profiles)))
    assert (
        len({(row.user_id // 100, row.segment) for row in members})
        == different_profiles
    )


def test_recommendation_hit_rate_outperforms_popularity_baseline(spark, datasets, fact):
    recommended = (
        predictions.repo_recommendations(spark, datasets["sf0.1"])
        .toPandas()
        .groupby("user_id")
        .repo_id.agg(set)
    )
    history = fact[fact.event_date < MARCH_START]
    holdout = fact[fact.event_date >= MARCH_START]
    history_repos, holdout_repos = (
        split.groupby("user_id").repo_id.agg(set) for split in (history, holdout)
    )
    popular_repos = (
        history.groupby("repo_id")
        .user_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )
    baseline = history_repos.map(
        lambda seen: {
            *[repo for repo in popular_repos[: len(seen) + 5] if repo not in seen][:5]
        }
    )

    def count_hits(recommendations) -> int:
        return sum(
            bool(recommendations[user] & holdout_repos.get(user, set()))
            for user in history_repos.index
        )

    assert all(
        len(recommended[user] - seen) == 5 for user, seen in history_repos.items()
    )
    assert count_hits(recommended) > 2 * count_hits(baseline)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(3)
    repos_by_user = {
        user: rng.sample(range(30), rng.randint(1, 4)) for user in range(60)
    }
    event_counts = {
        user: {repo: rng.randint(1, 3) for repo in repos}
        for user, repos in repos_by_user.items()
    }
    event_counts |= {
        100 + num_unseen: dict.fromkeys(range(num_unseen, 30), 1)
        for num_unseen in (0, 2, 7)
    }
    audience_sizes = Counter(
        repo for repo_counts in event_counts.values() for repo in repo_counts
    )
    affinity = defaultdict(Counter)
    primary_repos = {
        user: min(
            (-count / sqrt(sqrt(audience_sizes[repo])), repo)
            for repo, count in repo_counts.items()
        )[1]
        for user, repo_counts in event_counts.items()
    }
    for user, repo_counts in event_counts.items():
        for repo in repo_counts.keys() - {primary_repos[user]}:
            affinity[primary_repos[user]][repo] += ceil(
                100 / sqrt(len(repo_counts) - 1)
            )
            affinity[repo][primary_repos[user]] += ceil(
                100 / sqrt(len(repo_counts) - 1)
            )

    rows = [
        make_fact_row(user, repo, count=count)
        for user, repo_counts in event_counts.items()
        for repo, count in repo_counts.items()
    ]
    actual = collect_sorted_rows(
        repo_recommendations(make_df(spark, rows, FACT_SCHEMA))
    )
    for user, repo_counts in event_counts.items():
        scores = {
            repo: affinity[primary_repos[user]][repo] / 100 or -1 / audience_sizes[repo]
            for repo in audience_sizes.keys() - repo_counts.keys()
        }
        top_candidates = sorted(
            scores.items(), key=lambda candidate: (-candidate[1], candidate[0])
        )[:5]
        assert [row[1:] for row in actual if row[0] == user] == [
            (rank, *candidate) for rank, candidate in enumerate(top_candidates, 1)
        ]


def test_recommendation_join_on_position_is_salted(no_broadcasts):
    fact_df = make_df(
        no_broadcasts,
        [make_fact_row(user, repo=user % 7) for user in range(30)],
        FACT_SCHEMA,
    )
    joins = [
        line
        for line in get_physical_plan(repo_recommendations(fact_df)).splitlines()
        if "Join" in line and "position" in line
    ]
    # The second join has just one row per position and salt.
    assert len(joins) == 2 and "_salt" in joins[0]


@pytest.mark.parametrize("dataset", ["odd", "empty"])
def test_scores_are_valid_probabilities_with_insufficient_training_data(
    spark, datasets, dataset
):
    propensity_df = predictions.engagement_propensity(spark, datasets[dataset]).select(
        "probability"
    )
    likelihood_df = predictions.automation_likelihood(spark, datasets[dataset]).select(
        "likelihood"
    )
    scores = collect_sorted_rows(propensity_df.union(likelihood_df))
    assert all(0 < score < 1 for score, in scores) and bool(scores) == (
        dataset == "odd"
    )
