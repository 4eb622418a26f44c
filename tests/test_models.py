"""Tests for the models, audiences, reports and build job, using eight events that cover the boundary conditions."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from signalmill import Settings
from signalmill.learning.classifier import (
    feature_vector,
    fit_classifier,
    with_probability,
)
from signalmill.operators import audiences, marts, reports
from signalmill.operators.quality import (
    DECLARED_CHECKS,
    NotNull,
    Relationship,
    Unique,
    quality_report,
)
from signalmill.plans import models
from signalmill.sources.warehouse import Warehouse
from tests.builders import (
    make_enriched_df,
    event,
    with_failing_task,
    read_files_recursively,
    make_df,
    make_raw_df,
    suppression_list,
    utc,
)
from tests.comparing import get_physical_plan, collect_sorted_rows

SETTINGS = Settings(as_of=utc("2024-01-31T12:00"))
PULL_REQUEST = "PullRequestEvent"

EVENTS = [
    event(1, 1, 10, PULL_REQUEST, "2024-01-01T00:00:00Z", "Zed", "Acme/Api"),
    event(2, 1, 10, PULL_REQUEST, "2024-01-30T10:00:00Z", "Ann", "Acme/Api"),
    event(3, 2, 10, PULL_REQUEST, "2023-12-31T23:59:59Z", "Bo", "Acme/Api"),
    event(4, 2, 10, PULL_REQUEST, "2024-01-20T00:00:00Z", "Bo", "Acme/Core"),
    event(5, 3, 20, "ForkEvent", "2024-01-17T12:00:00Z", "Cy", "Acme/Web"),
    event(6, 4, 20, PULL_REQUEST, "2024-01-29T00:00:00Z", "Bot", "Acme/Web"),
    event(7, 4, 20, PULL_REQUEST, "2024-01-29T01:00:00Z", "Bot", "Acme/Web"),
    event(8, 5, None, "PushEvent", "2024-01-17T11:59:59Z", "Di", None),
]
CLEAN_EVENTS = [EVENTS[0], EVENTS[1], EVENTS[5]]


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("models")))
    return models.build_models(
        make_raw_df(spark, EVENTS), suppression_list(spark, 4), warehouse, SETTINGS
    )


def test_dim_users_uses_min_login_and_includes_users_without_repo(build):
    assert collect_sorted_rows(build.tables["dim_users"], "user_login") == [
        ("ann",),
        ("bo",),
        ("bot",),
        ("cy",),
        ("di",),
    ]


def test_fact_aggregates_by_day_and_drops_null_keys(build):
    actual = collect_sorted_rows(
        build.tables[models.FACT], "user_id", *marts.FACT_MEASURES
    )
    assert actual == [
        (1, 1, 1, 5),
        (1, 1, 1, 5),
        (2, 1, 1, 5),
        (2, 1, 1, 5),
        (3, 1, 0, 0),
        (4, 2, 2, 10),
    ]


def test_audiences_have_inclusive_bounds_and_exclude_suppressed_users(build):
    assert collect_sorted_rows(
        build.tables[models.HIGH_INTENT], "user_id", "score_last_n_days"
    ) == [(1, 10)]
    assert collect_sorted_rows(
        build.tables[models.NEWLY_ENGAGED], "user_id", "first_meaningful_event_ts"
    ) == [(3, None)]


@pytest.mark.parametrize(
    "changes, members",
    [
        ({"window_days": 29}, []),
        ({"window_days": 31}, [1, 2]),
        ({"score_threshold": 11}, []),
        ({"score_threshold": 99, "action_threshold": 2}, [1]),
    ],
)
def test_high_intent_thresholds_and_window_are_configurable(
    spark, build, changes, members
):
    settings = replace(SETTINGS, **changes)
    activity_df = audiences.user_activity(build.tables[models.ENRICHED], settings)
    audience_df = audiences.high_intent_users(
        activity_df, suppression_list(spark, 4, 4, None), settings
    )
    assert collect_sorted_rows(audience_df, "user_id") == [
        (user_id,) for user_id in members
    ]


def test_rankings_break_ties_by_key_and_count_renamed_repo_twice(build):
    fact_df, users_df, repos_df = (
        build.tables[name] for name in (models.FACT, "dim_users", "dim_repos")
    )
    top_users = reports.top_users_by_score(
        reports.with_total_score(users_df, fact_df)
    ).collect()
    assert [(row.user_id, row.total_score) for row in top_users] == [
        (1, 10),
        (2, 10),
        (4, 10),
        (3, 0),
    ]
    assert reports.top_repos_by_events(fact_df, repos_df).collect() == [
        ("acme/api", 4),
        ("acme/core", 4),
        ("acme/web", 3),
    ]
    assert [
        row.total_events
        for row in reports.daily_event_totals(fact_df, days=2).collect()
    ] == [1, 2]


def test_failed_checks_are_recorded_without_blocking_build(build):
    assert len(build.results) == len(DECLARED_CHECKS) == 53 and not build.skipped
    assert sorted(row[:3] for row in build.failures) == [
        (models.NEWLY_ENGAGED, "not_null", "first_meaningful_event_ts"),
        ("dim_repos", "unique", "repo_id"),
        (models.STAGED, "not_null", "repo_id"),
        (models.STAGED, "not_null", "repo_source"),
    ]


def test_full_refresh_checks_nulls_without_rescanning_payloads(
    spark, warehouse, monkeypatch
):
    def capture_report_plan(*args):
        plans.append(get_physical_plan(report_df := quality_report(*args)))
        return report_df

    plans = []
    events_df = make_raw_df(spark, EVENTS).withColumn(
        "payload", expr("if(event_id < '3', NULL, payload)")
    )
    raw_df = warehouse.publish(
        models.RAW, events_df.union(events_df.filter("event_id = '1'"))
    )
    monkeypatch.setattr(models, "quality_report", capture_report_plan)
    build = models.build_models(
        raw_df, suppression_list(spark), warehouse, SETTINGS, full_refresh=True
    )
    assert sorted(build.results) == sorted(quality_report(build.tables).collect())
    assert [row.failures for row in build.results if row.column_name == "payload"] == [
        3,
        3,
    ]
    assert len(plans) == 1 and "payload:string" not in plans[0]


def test_null_counts_cover_whole_table_when_build_reads_subset(
    spark, warehouse, monkeypatch
):
    def get_null_payload_counts(build: models.BuildResult) -> dict[str, int]:
        return {
            row.table_name: row.failures
            for row in build.results
            if row.column_name == "payload"
        }

    early_load_df = make_raw_df(spark, EVENTS[:2], "2024-01-10").withColumn(
        "payload", lit(None).cast("string")
    )
    raw_df = early_load_df.unionByName(make_raw_df(spark, EVENTS[2:], "2024-01-20"))
    original_stage_events = models.stage_events
    warehouse.publish(models.STAGED, original_stage_events(raw_df))
    incremental_build = models.build_models(
        raw_df, suppression_list(spark), warehouse, SETTINGS
    )
    assert get_null_payload_counts(incremental_build) == {
        models.RAW: 2,
        models.STAGED: 2,
    }

    monkeypatch.setattr(
        models, "stage_events", lambda df: with_failing_task(original_stage_events(df))
    )
    with pytest.raises(
        models.BuildFailed, match=f"failed tables: {models.STAGED}"
    ) as exc_info:
        models.build_models(
            raw_df, suppression_list(spark), warehouse, SETTINGS, full_refresh=True
        )
    assert get_null_payload_counts(exc_info.value.build) == {models.RAW: 2}


def test_classifier_predicts_in_same_session_after_build(build):
    users_df = build.tables["dim_users"].select(
        feature_vector(["user_id"]), expr("user_id > 2 AS is_late")
    )
    scored_df = with_probability(
        users_df, fit_classifier(users_df, "is_late", 1, 0.1), "likelihood"
    )
    assert [row.likelihood for row in scored_df.collect()] == pytest.approx(
        [4 / 7] * 5, abs=1e-3
    )


def test_full_refresh_runs_multiple_small_tasks_per_core(spark, warehouse):
    num_files = 4 * spark.sparkContext.defaultParallelism
    source_df = warehouse.publish(
        "source", spark.range(num_files, numPartitions=num_files).toDF("event_id")
    )
    table = warehouse.table(models.STAGED)
    original_conf = spark.conf.getAll
    models.update_incrementally(
        table, source_df, lambda df: df.withColumn("task", spark_partition_id()), 1
    )
    assert collect_sorted_rows(table.read(), "task") == [
        (partition_id,) for partition_id in range(num_files)
    ]
    assert spark.conf.getAll == original_conf


def test_unique_check_counts_values_and_other_checks_count_rows(spark):
    child_df = make_df(
        spark,
        [("x", "y,")] * 3 + [("x,", "y"), (None, "y"), (None, "y")],
        "a string, b string",
    )
    tables = {
        "child": child_df,
        "parent": make_df(spark, [("x,",), ("x,",), (None,)], "key string"),
    }
    checks = [
        NotNull("child", "a"),
        Unique("child", "both", ("a", "b")),
        Relationship("child", "a", "parent", "key"),
    ]
    actual = collect_sorted_rows(
        quality_report(tables, checks), "check_name", "failures"
    )
    assert actual == [("not_null", 2), ("relationships", 3), ("unique", 1)]


def test_failed_quality_gate_skips_downstream_tables_and_builds_other_branches(
    spark, warehouse, tmp_path
):
    def run_gated_build(
        events: list[str], *suppressed_ids: int | None
    ) -> models.BuildResult:
        inputs = make_raw_df(spark, events), suppression_list(spark, *suppressed_ids)
        return models.build_models(
            *inputs, warehouse, SETTINGS, full_refresh=True, gated=True
        )

    assert not run_gated_build(CLEAN_EVENTS, 4).failures
    published_files = read_files_recursively(
        tmp_path / "warehouse" / models.HIGH_INTENT
    )
    with pytest.raises(
        models.BuildFailed, match="seed_suppressed_users.user_id"
    ) as exc_info:
        run_gated_build(CLEAN_EVENTS[:1], None)
    assert exc_info.value.build.skipped == [models.HIGH_INTENT, models.NEWLY_ENGAGED]
    assert (
        read_files_recursively(tmp_path / "warehouse" / models.HIGH_INTENT)
        == published_files
    )
    assert warehouse.read("dim_users").count() == 1
    assert collect_sorted_rows(
        warehouse.read("quality_report").filter("status = 'fail'"), "table_name"
    ) == [(models.SEED,)]


def test_resumed_incremental_build_matches_full_build(
    spark, warehouse, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    raw_table = warehouse.table(models.RAW)
    suppressed_df = suppression_list(spark, 4)
    raw_table.merge(
        make_raw_df(spark, EVENTS[:4], "2024-01-10").unionByName(
            make_raw_df(spark, EVENTS[4:], "2024-01-20")
        )
    )
    models.build_models(raw_table.read(), suppressed_df, warehouse, SETTINGS)
    corrected_event = event(1, 3, 20, PULL_REQUEST, "2024-01-29T00:00:00Z")
    late_event = event(9, 3, 20, at="2020-01-01T00:00:00Z")
    raw_table.merge(make_raw_df(spark, [corrected_event, late_event], "2024-01-31"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(models, "enrich_events", raise_interrupted)
        models.build_models(raw_table.read(), suppressed_df, warehouse, SETTINGS)

    models.build_models(raw_table.read(), suppressed_df, warehouse, SETTINGS)
    full_build = models.build_models(
        raw_table.read(),
        suppressed_df,
        Warehouse(spark, str(tmp_path / "full")),
        SETTINGS,
    )
    for name, expected_df in full_build.tables.items():
        assert collect_sorted_rows(warehouse.read(name)) == collect_sorted_rows(
            expected_df
        ), name
    assert (
        warehouse.table(models.ENRICHED).merged_since(1).count() == 6
    ), "the oldest load is not read again"


def test_failed_write_preserves_mart_and_dependents_and_builds_other_tables(
    spark, warehouse, monkeypatch
):
    suppressed_df = suppression_list(spark)
    original_engagement_fact = marts.engagement_fact
    first_build = models.build_models(
        make_raw_df(spark, CLEAN_EVENTS), suppressed_df, warehouse, SETTINGS
    )
    monkeypatch.setattr(
        marts,
        "engagement_fact",
        lambda events, as_of: with_failing_task(
            original_engagement_fact(events, as_of)
        ),
    )
    with pytest.raises(
        models.BuildFailed, match=f"failed tables: {models.FACT}"
    ) as exc_info:
        models.build_models(
            make_raw_df(spark, EVENTS), suppressed_df, warehouse, SETTINGS
        )
    assert exc_info.value.build.skipped == [models.HIGH_INTENT]
    for name in (models.FACT, models.HIGH_INTENT):
        assert (
            collect_sorted_rows(warehouse.read(name))
            == collect_sorted_rows(first_build.tables[name])
            != []
        )
    assert warehouse.read("dim_users").count() == 5


def test_quarantined_event_is_removed_from_downstream_tables(spark, warehouse):
    for events in ([event(1, user=1), event(2, user=2)], [event(1, user=None)]):
        warehouse.table(models.RAW).merge(make_raw_df(spark, events))
        inputs = models.quarantine_invalid_inputs(
            warehouse.read(models.RAW), suppression_list(spark), warehouse
        )
        build = models.build_models(*inputs, warehouse, SETTINGS)
    for name in (models.STAGED, models.ENRICHED, models.FACT):
        assert collect_sorted_rows(build.tables[name], "user_id") == [(2,)]


def test_validated_events_are_staged_without_reparsing(spark, warehouse):
    raw_df = make_raw_df(spark, [event(1, login=" Ann"), event(2, user=None)])
    valid_df, _ = models.quarantine_invalid_inputs(
        raw_df, suppression_list(spark), warehouse
    )
    staged_df = models.stage_events(valid_df)
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(
        models.stage_events(raw_df.filter("event_id = '1'"))
    )
    assert "from_json" not in get_physical_plan(staged_df)
    assert collect_sorted_rows(
        warehouse.read("quarantined_raw_events")
    ) == collect_sorted_rows(raw_df.filter("event_id = '2'"))


def test_audience_window_prunes_date_partitions(build):
    plan = get_physical_plan(
        audiences.user_window_totals(build.tables[models.FACT], SETTINGS)
    )
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ >= 2024-01-01", plan)


def test_holdout_is_unbiased_deterministic_and_independent_across_campaigns(spark):
    def get_control_group(users_df, campaign: str) -> set:
        return set(
            collect_sorted_rows(
                audiences.assign_holdout(users_df, campaign, 0.1).filter(
                    "arm = 'control'"
                ),
                "user_id",
            )
        )

    members_df = spark.range(40_000).select(
        (col("id") * 1024).alias("user_id"), lit(20).alias("score_last_n_days")
    )
    spring_control = get_control_group(members_df, "spring")
    assert abs(len(spring_control) - 4000) < 240
    assert abs(len(spring_control & get_control_group(members_df, "summer")) - 400) < 80
    assert get_control_group(
        members_df.filter("user_id < 1e6").repartition(5), "spring"
    ) == {row for row in spring_control if row[0] < 1e6}


def test_window_totals_match_for_aggregated_and_unaggregated_fact_rows(spark):
    events_df = make_enriched_df(spark, EVENTS)
    aggregated_df = marts.engagement_fact(events_df, SETTINGS.as_of)
    unaggregated_df = marts.to_fact_rows(events_df)
    assert collect_sorted_rows(
        audiences.user_window_totals(aggregated_df, SETTINGS)
    ) == collect_sorted_rows(audiences.user_window_totals(unaggregated_df, SETTINGS))
