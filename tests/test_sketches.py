"""Compare sketch estimates with exact counts on inputs large enough to force approximation."""

import numpy as np
import pytest

from signalmill.operators import sketches
from signalmill.operators.audiences import WINDOW_TOTAL_COLUMNS
from signalmill.queries import reports
from signalmill.queries.common_sql import IS_SUPPRESSED, MODELS
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql


def test_reach_counts_returning_user_once(spark):
    fact_df = spark.range(240_000).selectExpr(
        "if(id < 3, 2L, 1L) AS repo_id",
        "date_add(DATE '2025-01-30', CAST(id DIV 60000 AS INT)) AS event_date",
        "id % 150000 * 4294967296 AS user_id",
        "2L AS events_count",
    )
    actual = collect_sorted_rows(
        sketches.estimate_repo_reach(sketches.build_daily_reach_sketches(fact_df))
    )
    expected = [
        (1, "2025-01", 239_994),
        (1, "2025-02", 240_000),
        (1, "all", 479_994),
        (2, "2025-01", 6),
        (2, "all", 6),
    ]
    assert [row[:3] for row in actual] == expected
    assert [row[3] for row in actual] == pytest.approx(
        [119_997, 120_000, 150_000, 3, 3], rel=0.03
    )


def test_quantile_estimates_are_within_rank_error_tolerance(spark):
    totals_df = spark.range(100_000).selectExpr(
        *(f"(id * 7919) % 100000 AS {name}" for name in WINDOW_TOTAL_COLUMNS.values())
    )
    actual = sketches.estimate_score_quantiles(totals_df).collect()
    assert len(actual) == 18
    assert all(
        row.users == 100_000 and abs(row.approx_value - row.percentile * 1000) <= 50
        for row in actual
    )


def test_detects_heavy_hitters_in_long_tail_distribution(spark):
    user_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2 WHEN id % 600 IN (5, 7) THEN -3 ELSE id END"
    events_df = spark.range(600_000, numPartitions=12).selectExpr(
        f"{user_id_expr} AS user_id"
    )
    actual = np.array(
        collect_sorted_rows(
            sketches.find_heavy_users(
                events_df.union(spark.range(9000).selectExpr("CAST(NULL AS LONG)"))
            )
        )
    )
    assert actual[:, 0].tolist() == [-2, -1] and set(actual[:, 2]) == {600_000}
    assert actual[:, 1] == pytest.approx([3000, 200_000], abs=300)


@pytest.mark.parametrize("dataset", ["odd", "empty"])
def test_estimates_are_exact_on_small_datasets(spark, datasets, dataset):
    reach_sql = f"""WITH {MODELS}
        SELECT repo_id, period, sum(events_count)::BIGINT AS events, count(DISTINCT user_id) AS approx_users
        FROM (SELECT *, unnest([strftime(event_date, '%Y-%m'), 'all']) AS period FROM fct_user_repo_engagement)
        GROUP BY ALL"""
    heavy_users_sql = f"""WITH {MODELS}
        SELECT user_id, count(*) AS approx_events, sum(count(*)) OVER ()::BIGINT AS total_events,
            {IS_SUPPRESSED} AS is_suppressed
        FROM stg_raw_events WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY 200 * approx_events >= total_events"""
    data_dir = datasets[dataset]
    assert_same_table(
        reports.approx_repo_reach(spark, data_dir).toArrow(),
        run_sql(reach_sql, data_dir),
    )
    assert_same_table(
        reports.approx_heavy_users(spark, data_dir).toArrow(),
        run_sql(heavy_users_sql, data_dir),
    )
    assert reports.approx_score_quantiles(spark, data_dir).count() == (
        18 if dataset == "odd" else 0
    )
