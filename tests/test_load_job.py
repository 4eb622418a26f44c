"""Integration tests for the load job on the local filesystem."""

import pytest

from signalmill import schemas
from signalmill.plans import load
from signalmill.plans.archive import compact_lake
from tests.builders import (
    event,
    read_files_recursively,
    lake_path,
    naive_utc,
    write_lake_files,
    utc,
)
from tests.comparing import collect_sorted_rows

FIRST_RUN = "2025-04-01T05:00"
SECOND_RUN = "2025-04-01T06:00"


def test_bad_file_blocks_only_its_org_until_repaired(lake, warehouse, tmp_path):
    bad_path = lake_path("acme", "b")
    files = {
        lake_path("acme", "a"): [event(1)],
        bad_path: [event(2), "", "[1]"],
        lake_path("acme", "c"): [event(3)],
        lake_path("acme-labs", "a"): "",
        lake_path("acme-labs", "z"): [event(4)],
    }
    write_lake_files(tmp_path / "lake", files)
    result = load.load_lake(lake, warehouse, utc(FIRST_RUN))
    assert (result.loaded_files, result.failed_files, result.bad_lines) == (3, 1, 1)
    assert warehouse.read("raw_events").columns == schemas.RAW_EVENTS.names
    assert collect_sorted_rows(warehouse.read("raw_events"), "event_id") == [
        ("1",),
        ("4",),
    ]
    assert collect_sorted_rows(warehouse.read("rejected_lines")) == [
        (bad_path, 3, "not_object", "[1]")
    ]
    assert collect_sorted_rows(result.stops()) == [("acme", bad_path, 3, "not_object")]

    warehouse_snapshot = read_files_recursively(tmp_path / "warehouse")
    load.load_lake(lake, warehouse, utc(SECOND_RUN))
    assert read_files_recursively(tmp_path / "warehouse") == warehouse_snapshot

    write_lake_files(tmp_path / "lake", {bad_path: [event(2)]})
    load.load_lake(lake, warehouse, utc(SECOND_RUN))
    assert warehouse.read("rejected_lines").isEmpty()
    assert warehouse.read("raw_events").count() == 4
    assert collect_sorted_rows(warehouse.read("file_ledger"), "path") == sorted(
        (path,) for path in files
    )


def test_creates_raw_table_when_all_pending_files_are_bad(lake, warehouse, tmp_path):
    write_lake_files(tmp_path / "lake", {lake_path("a", "a"): ["?"]})
    load.load_lake(lake, warehouse, utc(FIRST_RUN))
    assert (
        warehouse.table("raw_events").exists()
        and warehouse.read("raw_events").schema == schemas.RAW_EVENTS
    )


def test_commits_each_batch_and_skips_loaded_files_on_restart(
    lake, warehouse, tmp_path
):
    files = {lake_path("a", name): [event(1, login=name)] for name in "xyz"}
    files |= {
        lake_path("ab", "x"): [event(1, login="other")],
        lake_path("ab", "y"): ["?"],
        lake_path("ab", "z"): "",
    }
    write_lake_files(tmp_path / "lake", files)
    next(load.load_in_batches(lake, warehouse, utc(FIRST_RUN), files_per_step=1))
    assert collect_sorted_rows(warehouse.read("file_ledger"), "path") == [
        (lake_path("a", "x"),),
        (lake_path("ab", "x"),),
    ]
    assert collect_sorted_rows(warehouse.read("raw_events"), "user_login") == [
        ("other",)
    ]

    batches = load.load_in_batches(lake, warehouse, utc(SECOND_RUN), files_per_step=1)
    assert [
        collect_sorted_rows(batch.outcomes, "path", "status") for batch in batches
    ] == [
        [(lake_path("a", "y"), "loaded"), (lake_path("ab", "y"), "failed")],
        [(lake_path("a", "z"), "loaded")],
    ]
    assert collect_sorted_rows(warehouse.read("raw_events"), "user_login") == [("z",)]


def test_loads_only_requested_org(lake, warehouse, tmp_path):
    write_lake_files(
        tmp_path / "lake",
        {lake_path("a", "a"): [event(1)], lake_path("ab", "a"): [event(2)]},
    )
    load.load_lake(lake, warehouse, utc(FIRST_RUN), org="a")
    assert collect_sorted_rows(warehouse.read("raw_events"), "event_id") == [("1",)]


def test_deduplication_keeps_last_record_by_run_then_path_then_line(
    lake, warehouse, tmp_path
):
    newest_event = event(1, login="first", at="2025-03-31T00:00:00Z")
    last_file_events = [event(1, login="second"), event(1, login=" Third")]
    files = {lake_path("a", "b"): [newest_event], lake_path("a", "c"): last_file_events}
    write_lake_files(tmp_path / "lake", files)
    load.load_lake(lake, warehouse, utc(FIRST_RUN))
    assert collect_sorted_rows(warehouse.read("raw_events"), "user_login") == [
        (" Third",)
    ]

    write_lake_files(tmp_path / "lake", {lake_path("a", "a"): ['{"id":1}']})
    load.load_lake(lake, warehouse, utc(SECOND_RUN))
    expected_row = (
        "1",
        *[None] * 5,
        '{"id":1}',
        lake_path("a", "a"),
        naive_utc(SECOND_RUN),
    )
    assert collect_sorted_rows(warehouse.read("raw_events")) == [expected_row]


def test_load_is_noop_without_pending_files_even_if_loaded_file_changed(
    lake, warehouse, tmp_path
):
    load.load_lake(lake, warehouse, utc(FIRST_RUN))
    assert not (tmp_path / "warehouse").exists()

    write_lake_files(tmp_path / "lake", {lake_path("a", "a"): [event(1)]})
    load.load_lake(lake, warehouse, utc(FIRST_RUN))
    warehouse_snapshot = read_files_recursively(tmp_path / "warehouse")
    write_lake_files(tmp_path / "lake", {lake_path("a", "a"): [event(2)]})
    load.load_lake(lake, warehouse, utc(SECOND_RUN))
    assert read_files_recursively(tmp_path / "warehouse") == warehouse_snapshot


def test_retry_is_idempotent_when_interrupted_before_ledger_write(
    lake, warehouse, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    write_lake_files(tmp_path / "lake", {lake_path("a", "a"): [event(1), event(2)]})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "record_files", raise_interrupted)
        load.load_lake(lake, warehouse, utc(FIRST_RUN))
    assert (
        warehouse.read("raw_events").count() == 2
        and warehouse.read("file_ledger").isEmpty()
    )

    load.load_lake(lake, warehouse, utc(SECOND_RUN))
    assert (
        collect_sorted_rows(warehouse.read("raw_events"), "loaded_at")
        == [(naive_utc(SECOND_RUN),)] * 2
    )


def test_bad_lines_can_be_quarantined_without_blocking_load(lake, warehouse, tmp_path):
    path = lake_path("a", "a")
    write_lake_files(tmp_path / "lake", {path: "", lake_path("a", "b"): [event(3)]})
    # Deliberately corrupt input: truncated JSON, a missing id, and an invalid UTF-8 byte.
    (tmp_path / "lake" / path).write_bytes(
        b'{"id":1}\r{"id":\r\n{}\n{"id":"\xff"}\n\t{"id":1,"id":2} '
    )
    load.load_lake(lake, warehouse, utc(FIRST_RUN), stop_at_bad_file=False)
    assert collect_sorted_rows(warehouse.read("raw_events"), "event_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    rejected = collect_sorted_rows(
        warehouse.read("rejected_lines"), "line_no", "reason", "line"
    )
    assert rejected == [
        (2, "malformed", '{"id":'),
        (3, "missing_id", "{}"),
        (4, "malformed", '{"id":"\ufffd"}'),
    ]
    assert warehouse.read("file_ledger").count() == 2


def test_replay_reprocesses_only_loaded_files_in_window(lake, warehouse, tmp_path):
    in_window_path = lake_path("a", "a", "2025-03-20T10")
    out_of_window_path = lake_path("a", "a", "2025-03-20T11")
    write_lake_files(
        tmp_path / "lake",
        {in_window_path: [event(1), event(2)], out_of_window_path: [event(9)]},
    )
    load.load_lake(lake, warehouse, utc(FIRST_RUN))
    write_lake_files(
        tmp_path / "lake",
        {
            in_window_path: [event(1), event(2, login="new"), event(3), "?"],
            out_of_window_path: ["?"],
        },
    )

    hour = utc("2025-03-20T10")
    replayed_df = load.replay_window(lake, warehouse, hour, hour, utc(SECOND_RUN))
    assert collect_sorted_rows(replayed_df, "event_id", "effect") == [
        ("1", "unchanged"),
        ("2", "changed"),
        ("3", "inserted"),
    ]
    assert warehouse.read("raw_events").count() == 4
    assert collect_sorted_rows(warehouse.read("rejected_lines"), "path") == [
        (in_window_path,)
    ]


def test_recompaction_overwrites_archive_without_modifying_lake(lake, tmp_path):
    write_lake_files(
        tmp_path / "lake",
        {lake_path("a", "a"): [event(1, at="2025-01-01T00:00:00Z"), event(2, at=None)]},
    )
    compact_lake(lake, str(tmp_path / "archive"))
    write_lake_files(tmp_path / "lake", {lake_path("b", "a"): [event(1)]})
    lake_snapshot = read_files_recursively(tmp_path / "lake")

    archive_df = compact_lake(lake, str(tmp_path / "archive"))
    assert collect_sorted_rows(archive_df, "org", "line", "copies") == [
        ("a", event(2, at=None), 1),
        ("b", event(1), 2),
    ]
    assert (tmp_path / "archive" / "v2" / "rows" / "event_date=2025-03-30").is_dir()
    assert len(list((tmp_path / "archive").glob("v2/rows/event_date=*/*.parquet"))) == 2
    assert read_files_recursively(tmp_path / "lake") == lake_snapshot
