"""Tests for querying job-maintained tables in SQL by their catalog names."""

import pytest

from signalmill import Settings
from signalmill.operators import reports
from signalmill.plans import models, views
from signalmill.plans.load import load_lake
from signalmill.sources.catalog import Catalog
from signalmill.sources.warehouse import Warehouse
from tests.builders import event, lake_path, write_lake_files, suppression_list, utc
from tests.comparing import get_physical_plan, collect_sorted_rows

SETTINGS = Settings(as_of=utc("2025-04-01T06:00"))


@pytest.fixture
def named(spark, tmp_path):
    return Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        catalog=Catalog("test_models", raw_schema="test_raw"),
    )


@pytest.fixture
def load(lake, named, tmp_path):
    def load_file(name: str, *events: str) -> None:
        write_lake_files(tmp_path / "lake", {lake_path("a", name): events})
        load_lake(lake, named, SETTINGS.as_of)

    return load_file


def test_layer_views_show_corrections_without_duplicates_across_sessions(
    spark, named, load
):
    views.publish_layer_views(named, weights={})
    view_names = views.publish_layer_views(named)
    reader_session = spark.newSession()
    assert reader_session.table(view_names[models.ENRICHED]).isEmpty()
    load("a", event(1, login="Old"), event(2))
    assert reader_session.table(view_names[models.STAGED]).count() == 2
    load("b", event(1, login="New", kind="WatchEvent"))
    assert collect_sorted_rows(
        reader_session.table(view_names[models.STAGED]), "event_id", "user_login"
    ) == [("1", "new"), ("2", "ann")]
    assert collect_sorted_rows(
        reader_session.table(view_names[models.ENRICHED]), "event_id", "action_weight"
    ) == [("1", 1), ("2", 3)]


def test_catalog_tables_and_report_views_reflect_latest_build(spark, named, load):
    reader_session = spark.newSession()
    for file_name, events in (
        ("a", [event(1), event(2, user=2)]),
        ("b", [event(2, user=3, repo=11, name="acme/web")]),
    ):
        load(file_name, *events)
        tables = models.build_models(
            named.read(models.RAW), suppression_list(spark), named, SETTINGS
        ).tables
        for table_name, df in tables.items():
            catalog_df = reader_session.table(named.catalog.name_of(table_name))
            assert catalog_df.dtypes == df.dtypes and collect_sorted_rows(
                catalog_df
            ) == collect_sorted_rows(df)

    fact = tables[models.FACT]
    view_names = views.publish_report_views(named)
    expected = {
        "daily_event_totals": reports.daily_event_totals(fact),
        "top_users_by_score": reports.top_users_by_score(
            reports.with_total_score(tables["dim_users"], fact)
        ),
        "top_repos_by_events": reports.top_repos_by_events(fact, tables["dim_repos"]),
    }
    for report, df in expected.items():
        assert reader_session.table(view_names[report]).collect() == df.collect()
    single_day_df = reader_session.sql(
        f"SELECT * FROM test_models.{models.FACT} WHERE event_date = DATE '2025-03-30'"
    )
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(single_day_df)
