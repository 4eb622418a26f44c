"""Tests comparing the graph operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from signalmill.operators import overlap
from signalmill.operators.communities import engagement_communities
from signalmill.operators.influence import influence_rank
from tests.builders import make_df
from tests.comparing import sort_rows, collect_sorted_rows

EDGES_SCHEMA = "user_id long, repo_id long"


def generate_random_edges(
    seed: int, num_users: int, num_repos: int, num_samples: int
) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {
        (rng.randrange(-2, num_users), rng.randrange(-2, num_repos))
        for _ in range(num_samples)
    }


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_overlap_matches_brute_force_pairwise_comparison(spark, min_shared):
    bot_edges = {
        (1000 + step, repo) for step in (1, 2, 3, 5) for repo in range(0, 60, step)
    }
    edges = (
        generate_random_edges(1, 80, 60, 500)
        | bot_edges
        | {(user, 7) for user in range(300)}
    )
    users_by_repo = defaultdict(set)
    for user, repo in edges:
        users_by_repo[repo].add(user)
    expected = [
        (
            a,
            b,
            len(users_by_repo[a] & users_by_repo[b]),
            len(users_by_repo[a]),
            len(users_by_repo[b]),
        )
        for a, b in combinations(sorted(users_by_repo), 2)
        if len(users_by_repo[a] & users_by_repo[b]) >= min_shared
    ]
    overlap_df = overlap.repo_audience_overlap(
        make_df(spark, edges, EDGES_SCHEMA), min_shared, repos_per_shard=4
    )
    assert collect_sorted_rows(overlap_df.drop("jaccard")) == expected


def test_overlap_avoids_pair_explosion_for_high_degree_users(spark):
    """Enumerating every repository pair for these users would produce five billion rows."""
    bot_edges_df = spark.range(200_000).selectExpr(
        "id DIV 100000 AS user_id", "id % 100000 AS repo_id"
    )
    overlap_df = overlap.repo_audience_overlap(
        bot_edges_df.union(make_df(spark, [(7, 5), (7, 99_999)], EDGES_SCHEMA))
    )
    assert collect_sorted_rows(overlap_df) == [(5, 99_999, 3, 3, 3, 1.0)]


@pytest.mark.parametrize("edges_in_memory", [1, 1000])
def test_communities_match_union_find_on_graph_with_long_chain(spark, edges_in_memory):
    chain_users = random.Random(4).sample(range(1000, 2000), 120)
    edges = generate_random_edges(2, 150, 150, 170) | {
        (chain_users[i + offset], 1000 + i) for i in range(119) for offset in (0, 1)
    }
    parents = {}

    def find_root(node: tuple) -> tuple:
        return (
            node if parents.setdefault(node, node) == node else find_root(parents[node])
        )

    for user, repo in edges:
        min_root, max_root = sorted([find_root((0, user)), find_root((1, repo))])
        parents[max_root] = min_root
    node_counts = Counter((find_root(node), node[0]) for node in parents)
    expected = [
        (
            ("user", "repo")[node[0]],
            node[1],
            find_root(node)[1],
            node_counts[find_root(node), 0],
            node_counts[find_root(node), 1],
        )
        for node in parents
    ]
    assert collect_sorted_rows(
        engagement_communities(make_df(spark, edges, EDGES_SCHEMA), edges_in_memory)
    ) == sort_rows(expected)


def test_influence_rank_matches_exact_solution_within_tolerance(spark):
    rng = random.Random(6)
    chain_edges = {(500 + i + offset, 500 + i) for i in range(40) for offset in (0, 1)}
    edges = (
        generate_random_edges(3, 200, 40, 300)
        | {(user, 1) for user in range(200)}
        | chain_edges
        | {(900, 900)}
    )
    weighted_edges = [
        (user, repo, rng.choice([1, 2, 5, 1000])) for user, repo in sorted(edges)
    ]
    nodes = sorted(
        {("user", user) for user, _ in edges} | {("repo", repo) for _, repo in edges}
    )
    weights = np.zeros((len(nodes), len(nodes)))
    for user, repo, weight in weighted_edges:
        weights[nodes.index(("user", user)), nodes.index(("repo", repo))] = weight
    weights += weights.T
    num_nodes = len(nodes)
    exact_ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    actual = collect_sorted_rows(
        influence_rank(
            make_df(spark, weighted_edges, f"{EDGES_SCHEMA}, weight long"),
            links_per_shard=16,
        )
    )
    assert [row[:3] for row in actual] == [
        (*node, total_weight)
        for node, total_weight in zip(nodes, weights.sum(0), strict=True)
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_ranks, rel=0.005)


def test_influence_rank_handles_empty_graph(spark):
    assert influence_rank(make_df(spark, [], f"{EDGES_SCHEMA}, weight long")).isEmpty()
