"""Tests for the ingestion job on a real file system, including recovery from mid-run failures."""

import pytest

from signalmill import schemas
from signalmill.plans import ingest
from signalmill.plans.load import load_lake
from signalmill.queries.ingestion import ingest_feed_to_lake
from tests.builders import (
    event,
    read_files_recursively,
    make_df,
    lake_path,
    make_page,
    naive_utc,
    utc,
    write_dataset,
)
from tests.comparing import collect_sorted_rows


def make_pages_df(spark, *pages):
    return make_df(spark, pages, schemas.FEED_PAGES)


def test_ingest_writes_compact_ndjson_and_is_idempotent(
    spark, lake, warehouse, tmp_path
):
    pages = make_pages_df(
        spark,
        make_page("acme", 1, 2, [7], at="2025-03-04T06:00"),
        make_page(
            "acme",
            1,
            1,
            '[\n  {"id": 9, "size": 1.10, "text": "é\\n"}\n]',
            at="2025-03-04T05:59",
        ),
        make_page("acme", 2, 1, [9, 7]),
        make_page("down", 1, 1, "<html>", status=502),
    )
    ingest.ingest_feed(pages, lake, warehouse)
    content = '{"id":9,"size":1.10,"text":"é\\n"}\n' + event(7) + "\n"
    expected = {
        lake_path("acme", "events-latest-9-oldest-7", "2025-03-04T05"): content.encode()
    }
    assert read_files_recursively(tmp_path / "lake") == expected

    assert (
        ingest.ingest_feed(pages, lake, warehouse)
        .filter("outcome = 'landed'")
        .isEmpty()
    )
    assert read_files_recursively(tmp_path / "lake") == expected
    assert collect_sorted_rows(
        warehouse.read("ingest_checkpoints"), "org", "last_processed_id"
    ) == [("acme", "9")]
    logged_polls = collect_sorted_rows(
        warehouse.read("poll_log"), "org", "poll_id", "outcome"
    )
    assert logged_polls == [
        ("acme", 1, "landed"),
        ("acme", 2, "empty"),
        ("down", 1, "failed"),
    ]


def test_restart_after_landing_rewrites_identical_batches(
    spark, lake, warehouse, tmp_path
):
    pages = make_pages_df(
        spark, make_page("acme", 1, 1, [5, 4]), make_page("acme", 2, 1, [6, 5])
    )
    ingest.land_polls(pages, lake, warehouse)
    files_before_restart = read_files_recursively(tmp_path / "lake")
    assert (
        len(files_before_restart) == 2
        and not warehouse.table("ingest_checkpoints").exists()
    )

    ingest.ingest_feed(pages, lake, warehouse)
    assert read_files_recursively(tmp_path / "lake") == files_before_restart
    assert collect_sorted_rows(
        ingest.read_landed_events(lake, warehouse), "event_id"
    ) == [("4",), ("5",), ("6",)]


def test_checkpoint_is_not_saved_when_lake_write_fails(
    spark, lake, warehouse, tmp_path
):
    (tmp_path / "lake").write_text("a file where the folder should be")
    with pytest.raises(Exception, match="lake"):
        ingest.ingest_feed(
            make_pages_df(spark, make_page("acme", 1, 1, [5])), lake, warehouse
        )
    assert not warehouse.table("ingest_checkpoints").exists()


def test_loader_deduplicates_batch_retried_in_next_hour(
    spark, lake, warehouse, tmp_path
):
    ingest.land_polls(
        make_pages_df(spark, make_page("acme", 1, 1, [5], at="2025-03-04T05:50")),
        lake,
        warehouse,
    )
    ingest.ingest_feed(
        make_pages_df(spark, make_page("acme", 1, 1, [5], at="2025-03-04T06:20")),
        lake,
        warehouse,
    )
    batch_paths = [
        lake_path("acme", "events-latest-5-oldest-5", hour)
        for hour in ("2025-03-04T05", "2025-03-04T06")
    ]
    assert sorted(read_files_recursively(tmp_path / "lake")) == batch_paths
    load_lake(lake, warehouse, utc("2025-03-05"))
    assert collect_sorted_rows(
        warehouse.read("raw_events"), "event_id", "ingested_file"
    ) == [("5", batch_paths[1])]


def test_distinct_org_names_map_to_distinct_partitions(spark, tmp_path):
    orgs = ["", "a%252Fb", "a%2Fb", "a/b"]
    dataset = write_dataset(
        tmp_path,
        feed_pages=[make_page(org, 1, 1, f"[{event(5, login=org)}]") for org in orgs],
    )
    landed_df = ingest_feed_to_lake(spark, dataset).selectExpr(
        "*", "get_json_object(event_json, '$.actor.login') AS login"
    )
    assert collect_sorted_rows(landed_df, "org", "login", "landed_hour") == [
        (org, org, naive_utc("2025-03-30T10")) for org in orgs
    ]
