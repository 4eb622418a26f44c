"""Tests comparing each exact query with its DuckDB reference SQL on generated, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest

from signalmill.cli import available_queries

QUERIES = available_queries()

# These queries have no single correct result. Other tests check their error bounds.
INEXACT_QUERIES = {
    "approx_heavy_users",
    "approx_repo_reach",
    "approx_score_quantiles",
    "audience_holdout_sample",
    "automation_likelihood",
    "engagement_propensity",
    "influence_rank",
    "repo_recommendations",
    "user_segments",
}


def expected_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark, datasets) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected cases concurrently, since a single query on small data leaves most cores idle."""

    def run_query(name: str, dataset: str) -> pa.Table:
        return QUERIES[name](spark, datasets[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_only_inexact_queries_lack_reference_sql():
    assert {name for name in QUERIES if expected_sql(name) is None} == INEXACT_QUERIES
