"""Tests for URL rules, and for trust and distrust scores against a closed-form solution. All sites are synthetic."""

import random
import re

import numpy as np
import pytest

from signalmill.llm import link_graph
from signalmill.llm.link_graph import RandomWalkConfig, propagate_trust, site_links
from signalmill.llm.queries import URL_RULES
from signalmill.llm.url_filter import filter_urls, seeds_by_name
from signalmill.scratch import spool
from tests.builders import make_df
from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents

PAGES_SCHEMA = "page_id long, url string, html string"
SEEDS_SCHEMA = "site string, trusted boolean"


def make_links_html(*sites: str) -> str:
    return "".join(f'<a href="https://{site}/x">x</a>' for site in sites)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.ORG/es/1?x",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#a",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x\n://É.com/de/\n://b", "É.com", "/de/\n://b", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = documents(
        spark,
        [(page_id, url, None) for page_id, (url, *_) in enumerate(cases)] * 2
        + [(None, "", "")],
        PAGES_SCHEMA,
    )
    result = filter_urls(pages, URL_RULES, make_df(spark, [], SEEDS_SCHEMA))
    expected = sort_rows(
        [(page_id, *rest) for page_id, (_, *rest) in enumerate(cases)] * 2
    )
    assert (
        collect_sorted_rows(result, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert not re.search("Python|Pandas|MapInArrow", get_physical_plan(result))


def test_site_links_normalizes_href_variants(spark):
    html = """<A class=x HREF='//WWW.B.test:80'><a href=http://me@c.test./?q><a href="/local"><a data-href="//no.test">"""
    pages = documents(
        spark,
        [
            (
                1,
                "http://www.a.test/",
                html + "<a " * 50_000 + make_links_html("a.test", "b.test"),
            )
        ],
        PAGES_SCHEMA,
    )
    assert collect_sorted_rows(site_links(pages)) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_scores_match_linear_system_solution(spark):
    rng = random.Random(1)
    num_sites = 40
    config = RandomWalkConfig(damping=0.5, tolerance=1e-3)
    links = {
        (rng.choice([0, rng.randrange(num_sites)]), rng.randrange(num_sites))
        for _ in range(120)
    }
    adjacency = np.zeros((num_sites, num_sites))
    adjacency[tuple(zip(*links, strict=True))] = 1

    def solve_scores(edges: np.ndarray, seeds: list[int]) -> np.ndarray:
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        return (1 - config.damping) * np.linalg.solve(
            np.eye(num_sites) - config.damping * transitions.T,
            np.isin(range(num_sites), seeds),
        )

    seeds = make_df(
        spark,
        [
            ("0", True),
            ("0", True),
            ("1", True),
            ("2", False),
            (None, True),
            ("3", None),
        ],
        SEEDS_SCHEMA,
    )
    actual = np.zeros((num_sites, 2))
    for site, *scores in propagate_trust(
        make_df(
            spark, [map(str, link) for link in links], "source string, target string"
        ),
        seeds,
        config,
    ).collect():
        actual[int(site)] = scores
    assert actual == pytest.approx(
        np.stack(
            [solve_scores(adjacency, [0, 1]), solve_scores(adjacency.T, [2])], axis=1
        ),
        abs=1e-3,
    )


def test_site_linking_to_blocked_site_is_blocked_unless_trust_outweighs_distrust(spark):
    sites = {
        "big-casino.test": (make_links_html("victim.test"), "block"),
        "farm.test": (make_links_html("big-casino.test"), "block"),
        "feeder.test": (make_links_html("farm.test"), "block"),
        "victim.test": ("", "allow"),
        "school.edu": (make_links_html("news.test"), "allow"),
        "news.test": (make_links_html("big-casino.test"), "allow"),
    }
    pages = documents(
        spark,
        [
            (page_id, f"http://{site}/", sites[site][0])
            for page_id, site in enumerate(sites)
        ],
        PAGES_SCHEMA,
    )
    result = filter_urls(pages, {}, seeds_by_name(pages, ["edu"], ["casino"]))
    assert collect_sorted_rows(result, "host", "verdict") == sorted(
        (site, verdict) for site, (_, verdict) in sites.items()
    )


def test_scores_propagate_through_high_fan_out(spark):
    doorways, courses = (
        [f"{prefix}{i}.test" for i in range(3000)] for prefix in ("doorway", "course")
    )
    links = [
        link
        for site in doorways
        for link in [("hub.test", site), (site, "casino.test")]
    ]
    links += [
        link
        for site in courses
        for link in [("school.edu", site), (site, "library.test")]
    ]
    pages = make_df(
        spark,
        [(1, "http://hub.test/"), (2, "http://library.test/")],
        "page_id long, url string",
    )
    seeds = make_df(spark, [("casino.test", False), ("school.edu", True)], SEEDS_SCHEMA)
    result = filter_urls(
        pages, {}, seeds, links=make_df(spark, links, "source string, target string")
    )
    two_hop_score = pytest.approx(0.15 * 0.85**2)
    expected = [(1, "block", 0, two_hop_score), (2, "allow", two_hop_score, 0)]
    assert (
        collect_sorted_rows(result, "page_id", "verdict", "trust", "distrust")
        == expected
    )


def test_explicit_links_are_used_instead_of_html(spark):
    pages = make_df(
        spark,
        [(1, "http://farm.test/"), (2, "http://plain.test/")],
        "page_id long, url string",
    )
    links = make_df(
        spark, [("farm.test", "casino.test")], "source string, target string"
    )
    result = filter_urls(
        pages, {}, seeds_by_name(pages, ["edu"], ["casino"], links), links=links
    )
    assert collect_sorted_rows(result, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]


def test_propagation_step_does_not_shuffle_links(no_broadcasts):
    def make_spooled_df(*columns: str):
        return spool(
            no_broadcasts.range(50).selectExpr(
                "id % 2 = 0 AS trusted", "string(id) AS site", *columns
            )
        )

    frontier = make_spooled_df("1D AS mass")
    out_degrees = make_spooled_df("1L AS degree", "array(id % 3) AS shelves")
    with link_graph._cache_transitions(
        make_spooled_df("string(id + 1) AS next_site", "id % 3 AS shelf")
    ) as transitions:
        transitions.count()
        propagated = link_graph._propagate_mass(frontier, out_degrees, transitions, 0.5)
        assert [row.mass for row in propagated.collect()] == [0.5] * 50
        plan_above_cache = get_physical_plan(propagated).partition("InMemoryRelation")[
            0
        ]
    assert len(re.findall(r"Exchange hashpartitioning\(.*shelf", plan_above_cache)) == 1
