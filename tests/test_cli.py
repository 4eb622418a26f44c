"""End-to-end CLI tests, from captured feed pages to reports."""

import pytest

from signalmill import schemas
from signalmill.cli import main
from signalmill.sources.tables import Table
from tests.builders import event, make_df, lake_path, make_page, write_lake_files
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands each name in ``path_flags`` to ``--<name>=<tmp_path>/<name>``."""

    def run_command(command: str, path_flags: str, *extra_args: str) -> int:
        return main(
            [
                command,
                *(f"--{name}={tmp_path / name}" for name in path_flags.split()),
                *extra_args,
            ]
        )

    return run_command


def test_exit_code_reports_data_quality_failures(run, warehouse, tmp_path):
    write_lake_files(
        tmp_path / "lake", {lake_path("acme", "a"): [event(1, user=None), "?"]}
    )
    write_lake_files(tmp_path, {"suppression-list": "user_id,user_login,reason\n"})
    assert run("load", "lake warehouse") == 1
    assert run("stream-load", "lake warehouse stream-checkpoint") == 0
    assert warehouse.read("raw_events").count() == 1
    assert run("build", "warehouse suppression-list", "--gated") == 1


def test_streamed_feed_supports_replay_compaction_and_quarantine(
    spark, run, warehouse, tmp_path
):
    body = f"[{event(2, user=None)},{event(1)}]"
    make_df(spark, [make_page("acme", 1, 1, body)], schemas.FEED_PAGES).write.parquet(
        str(tmp_path / "pages")
    )
    write_lake_files(
        tmp_path, {"suppression-list": "user_id,user_login,reason\n,unknown,\n"}
    )

    assert run("stream-ingest", "pages lake warehouse stream-checkpoint") == 0
    assert run("ingest", "pages lake warehouse") == 0
    assert run("compact", "lake archive") == 0
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "archive")).read(), "event_id", "copies"
    ) == [("1", 1), ("2", 1)]
    assert (
        run(
            "replay",
            "lake warehouse",
            "--first-hour=2025-03-30T10",
            "--last-hour=2025-03-30T10",
        )
        == 0
    )
    assert run("build", "warehouse suppression-list", "--gated", "--screen") == 0
    assert collect_sorted_rows(
        warehouse.read("quarantined_raw_events"), "event_id"
    ) == [("2",)]
    assert collect_sorted_rows(
        warehouse.read("quarantined_suppressed_users"), "user_login"
    ) == [("unknown",)]


def test_adopts_existing_raw_table(run, warehouse, datasets):
    assert (
        run(
            "adopt",
            "warehouse",
            "raw_events",
            f"--parquet={datasets['odd']}/raw_events.parquet",
        )
        == 0
    )
    assert warehouse.read("raw_events").count() > 700


def test_queries_are_listed_and_run_by_name(spark, run, datasets, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_users_by_score" in capsys.readouterr().out
    assert (
        run("query", "output", "top_users_by_score", f"--data={datasets['sf0.001']}")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "output")).count() == 10
    with pytest.raises(SystemExit):
        main(["query", "unknown", "--data=."])


def test_diagnostic_catalog_and_maintenance_commands_on_live_warehouse(
    spark, run, warehouse, tmp_path, capsys
):
    write_lake_files(
        tmp_path / "lake",
        {
            lake_path(org, name): [event(f"{org}{name}")]
            for org in "ab"
            for name in "12"
        },
    )
    assert (
        run(
            "load",
            "lake warehouse",
            "--org=a",
            "--files-per-step=1",
            "--as-of=2026-01-01",
        )
        == 0
    )

    def run_query(name: str, *columns: str) -> list[tuple]:
        assert (
            run(
                "query",
                "lake warehouse",
                name,
                f"--output={tmp_path / name}",
                "--as-of=2026-01-04",
            )
            == 0
        )
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)), *columns)

    assert run_query("reconcile_lake_with_raw", "verdict") == [
        ("ok",),
        ("ok",),
        ("pending",),
        ("pending",),
    ]
    assert run_query("check_freshness", "scope", "status") == [
        ("org", "warn"),
        ("table", "warn"),
    ]

    assert run("name", "warehouse", "--schema=cli", "--raw-schema=cli_raw") == 0
    assert (
        spark.sql("SELECT sum(action_weight) FROM cli_raw.int_events_enriched").first()[
            0
        ]
        == 6
    )
    assert run("optimize", "warehouse") == 0
    capsys.readouterr()
    assert run("expired", "warehouse") == 0
    expired = [line.split("/warehouse/")[1] for line in capsys.readouterr().out.split()]
    assert sorted(expired) == [
        "file_ledger/v1",
        "file_ledger/v2",
        "raw_events/v1",
        "raw_events/v2",
    ]

    write_lake_files(tmp_path, {"users": "user_id,user_login,reason\n1,,\n"})
    assert run("erase", "users lake warehouse") == 0
    assert warehouse.read("raw_events").isEmpty()
