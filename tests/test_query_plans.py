"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from signalmill.operators.incremental import (
    prune_by_event_ids,
    filter_since_cutoff,
    lookup_events,
)
from signalmill.operators.marts import engagement_fact, compute_fact_changes
from signalmill.operators.skew import (
    RANGE_BUCKET,
    join_totals,
    with_range_bucket,
    look_up,
    with_running_total,
)
from signalmill.queries import (
    audiences,
    loading,
    modelling,
    modelling_sql,
    quality,
    reports,
)
from signalmill.session import clone_session
from signalmill.sources.dataset import PARSING_TASKS
from tests.builders import make_enriched_df, event, make_raw_df, utc
from tests.comparing import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize(
    "query",
    [
        reports.top_users_by_score,
        reports.contribution_funnel,
        reports.rolling_active_users,
        audiences.audience_diagnostics,
        audiences.audience_threshold_sweep,
        audiences.audience_holdout_sample,
        loading.flatten_raw_events,
    ],
)
def test_json_is_parsed_once_in_jvm(spark, datasets, query):
    plan = get_physical_plan(query(spark, datasets["sf0.001"]))
    # The parse that captures corrupt records runs on every row. Other parses are fallbacks for edge cases.
    assert plan.count("StructField(corrupt,") == 1
    assert not re.search(r"Filter .*from_json", plan)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_distinct_versions_are_counted_only_for_duplicates_without_reparsing(
    spark, datasets
):
    plan = get_physical_plan(loading.redelivered_events(spark, datasets["sf0.001"]))
    assert plan.index("Expand") < plan.index("LeftSemi") and "from_json" not in plan


def test_ranking_reads_only_payload_and_avoids_global_sort(spark, datasets):
    plan = get_physical_plan(reports.top_users_by_score(spark, datasets["sf0.001"]))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "ReadSchema: struct<payload:string>" in plan


def test_freshness_check_prunes_payload_column(spark, datasets):
    assert "payload" not in get_physical_plan(
        quality.check_freshness(spark, datasets["sf0.001"])
    )


def test_per_repo_ranking_applies_limit_before_shuffle(spark, datasets):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(reports.top_users_per_repo(spark, datasets["sf0.001"])),
    )


def test_lookback_filter_is_pushed_down_for_all_table_versions(spark, warehouse):
    raw_table = warehouse.table("raw_events")
    for event_id in range(3):
        raw_table.merge(make_raw_df(spark, [event(event_id)]))
    plan_lines = get_physical_plan(
        filter_since_cutoff(raw_table.read(), utc("2025-03-30"))
    ).splitlines()
    scans = [line for line in plan_lines if "FileScan" in line and "payload" in line]
    assert len(scans) == 1 and all(
        "GreaterThanOrEqual(loaded_at" in scan for scan in scans
    )


def test_stored_events_are_pruned_before_payload_shuffle(no_broadcasts):
    stored_df = make_raw_df(no_broadcasts, [event(event_id) for event_id in range(200)])
    requested_df = make_raw_df(no_broadcasts, [event(7), event(7), event(999)])
    candidates_df = prune_by_event_ids(stored_df, requested_df)
    assert collect_sorted_rows(candidates_df, "event_id") == [
        ("7",)
    ] and "hashpartitioning(event_id" not in get_physical_plan(candidates_df)
    assert collect_sorted_rows(
        lookup_events(stored_df, requested_df), "event_id", "payload"
    ) == [("7", event(7))]


def test_stored_fact_table_is_not_broadcast(spark, warehouse):
    events_df = make_enriched_df(spark, [event(1)])
    fact_df = warehouse.publish("fact", engagement_fact(events_df, utc("2025-04-01")))
    assert "Broadcast" not in get_physical_plan(
        compute_fact_changes(fact_df, withdrawn=events_df.limit(0), added=events_df)
    )


def test_lake_files_are_not_broadcast(lake):
    files_df = lake.read()
    assert "Broadcast" not in get_physical_plan(
        files_df.join(files_df.select("path"), "path")
    )


def test_join_totals_splits_skewed_partition(no_broadcasts):
    conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    session = clone_session(no_broadcasts, conf)
    df = session.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    joined_df = join_totals(df, df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_distributes_hot_key_without_aqe(no_broadcasts):
    session = clone_session(
        no_broadcasts,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"},
    )
    df = session.range(60_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    joined_df = look_up(df, df.groupBy("key").count(), "key", spread_by="id")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 6_000


def test_input_is_repartitioned_for_parsing_only_when_configured(spark, datasets):
    assert "Exchange" not in get_physical_plan(
        modelling.stage_events(spark, datasets["odd"])
    )
    assert (
        modelling.stage_events(
            clone_session(spark, {PARSING_TASKS: "5"}), datasets["odd"]
        ).rdd.getNumPartitions()
        == 5
    )


@pytest.fixture
def finely_sliced(spark):
    """Return a session that splits even small inputs into many range buckets."""
    conf = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(spark, conf)


def test_running_totals_across_range_buckets_match_window_sum(finely_sliced):
    df = finely_sliced.range(3000).selectExpr(
        "if(id % 2 = 0, 0, id % 50) AS team", "id", "id % 7 AS amount"
    )
    assert (
        max(
            row["count"]
            for row in with_range_bucket(df, "team", "id")
            .groupBy(RANGE_BUCKET)
            .count()
            .collect()
        )
        < 400
    )
    actual_df = with_running_total(
        df, "total", col("amount"), group=["team"], order=[desc("id")]
    )
    expected_df = df.selectExpr(
        "id", "sum(amount) OVER (PARTITION BY team ORDER BY id DESC)"
    )
    assert collect_sorted_rows(actual_df, "id", "total") == collect_sorted_rows(
        expected_df
    )


def test_name_histories_are_merged_across_range_buckets(finely_sliced, datasets):
    actual = modelling.repo_name_history(finely_sliced, datasets["odd"]).toArrow()
    assert_same_table(actual, run_sql(modelling_sql.REPO_NAME_HISTORY, datasets["odd"]))
