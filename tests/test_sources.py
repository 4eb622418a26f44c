"""Tests for the data lake, CSV suppression list, relational export and scratch space."""

import atexit
import random
import subprocess
import sys
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from signalmill import schemas, scratch
from signalmill.folders import Folder
from signalmill.session import clone_session
from signalmill.sources import file_tasks
from signalmill.sources.lake import FolderLake, TableBackedLake, LakeScope
from signalmill.sources.suppression import read_suppression_list, write_suppression_list
from tests.builders import (
    read_files_recursively,
    make_df,
    lake_path,
    write_lake_files,
    utc,
)
from tests.comparing import sort_rows, collect_sorted_rows

FILES_SCHEMA = "path string, content string"


def test_files_round_trip_byte_for_byte(spark, tmp_path):
    event_files = {
        lake_path("é & [x]", "a b%20+*"): "é\r\n\r😀",
        lake_path("acme", "empty"): "",
        lake_path("acme", "_hidden/.deeper/a:b"): "x",
        "source=github/org=acme/loose.ndjson": "y\n",
    }
    objects = event_files | {
        "backup/a.ndjson": "z",
        f"{lake_path('acme', 'a')}.gz": "z",
    }
    lake = FolderLake(spark, str(tmp_path / "a lake%20"))
    lake.write(make_df(spark, objects.items(), FILES_SCHEMA))
    assert read_files_recursively(tmp_path / "a lake%20") == {
        path: text.encode() for path, text in objects.items()
    }
    for source in (
        lake,
        TableBackedLake(make_df(spark, objects.items(), FILES_SCHEMA)),
    ):
        assert collect_sorted_rows(source.read()) == sorted(event_files.items())
        assert collect_sorted_rows(source.listing()) == sorted(
            (path, len(text.encode())) for path, text in event_files.items()
        )


def test_file_chunks_are_written_in_order(spark, lake, tmp_path):
    chunks = [("a", f"{index},", index) for index in range(300)]
    lake.write(
        make_df(spark, reversed(chunks), f"{FILES_SCHEMA}, number int"), "number"
    )
    assert (tmp_path / "lake" / "a").read_text() == "".join(
        text for _, text, _ in chunks
    )


def test_arbitrary_object_paths_round_trip_within_lake_root(spark, lake, tmp_path):
    objects = [
        (path, path)
        for path in (
            "a/../../outside",
            "logs//x.txt",
            "logs/%/x.txt",
            "/a",
            "a/",
            "./%.",
            "...",
        )
    ]
    lake.write(make_df(spark, objects, FILES_SCHEMA))
    assert [path.name for path in tmp_path.iterdir()] == ["lake"]
    assert collect_sorted_rows(lake.fetch(lake.objects())) == sorted(objects)


def test_listing_prunes_out_of_scope_partitions(lake, tmp_path):
    hours = [
        "2024-12-31T23",
        "2025-01-01T00",
        "2025-03-20T10",
        "2025-03-20T11",
        "2025-04-01T00",
    ]
    write_lake_files(
        tmp_path / "lake",
        {lake_path(org, "a", hour): "" for org in ("a", "ab") for hour in hours},
    )
    # These file names are deliberately invalid UTF-8, so listing an excluded partition fails.
    excluded_partitions = [
        ("ab", hours[2]),
        *(("a", hours[index]) for index in (0, 3, 4)),
    ]
    write_lake_files(
        tmp_path / "lake",
        {lake_path(org, "\udcff", hour): "" for org, hour in excluded_partitions},
    )
    scope = LakeScope("a", (utc(hours[1]), utc(hours[2])))
    assert collect_sorted_rows(lake.listing(scope), "path") == [
        (lake_path("a", "a", hour),) for hour in hours[1:3]
    ]
    with pytest.raises(Exception, match="UnicodeDecodeError"):
        lake.listing().collect()


def test_partition_count_scales_with_data_size(spark, tmp_path):
    lake = FolderLake(spark, str(tmp_path), bytes_per_task=2**30)
    files_df = spark.range(100).selectExpr(
        "string(id) AS path", f"{2**29}L AS size_bytes"
    )
    assert lake.fetch(files_df).rdd.getNumPartitions() == 51


def test_object_store_config_is_propagated_to_tasks(spark):
    # The endpoint and credentials are dummy test values.
    conf = {
        "fs.s3a.endpoint": "store.invalid:9000",
        "fs.s3a.endpoint.region": "local",
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.events.access.key": "for-this-bucket",
        "fs.s3a.secret.key": "hunter2",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.path.style.access": "true",
    }
    store = FolderLake(clone_session(spark, conf), "s3a://events/lake/").store
    assert store.s3_options() == {
        "endpoint_override": "store.invalid:9000",
        "region": "local",
        "access_key": "for-this-bucket",
        "secret_key": "hunter2",
        "scheme": "http",
        "force_virtual_addressing": False,
    }
    assert store.connect()[1] == "events/lake" and "hunter2" not in repr(store)


def test_files_are_filtered_before_content_is_read(lake, tmp_path):
    def filter_files(files_df):
        assert "content" not in files_df.columns
        return files_df.filter("size_bytes = 1")

    write_lake_files(
        tmp_path / "lake", {lake_path("a", "a"): "x", lake_path("a", "b"): "yy"}
    )
    assert collect_sorted_rows(lake.read(filter_files), "content") == [("x",)]


def test_file_tasks_unpickle_without_package_installed():
    pickled_tasks = cloudpickle.dumps(
        [
            file_tasks.descend,
            file_tasks.read_files,
            file_tasks.write_files,
            LakeScope().folder_test(),
        ]
    )
    unpickle_script = "import pickle, sys; sys.modules['signalmill'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_tasks,
        check=True,
        timeout=120,
    )


def test_suppression_list_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "😀",
        "null",
        "\ufeff",
        "\0",
        "'",
    ]

    def generate_text() -> str | None:
        return rng.choice([None, "".join(rng.choices(tokens, k=rng.randint(0, 4)))])

    rows = [
        (rng.choice([None, -1, 2**63 - 1]), generate_text(), generate_text())
        for _ in range(3000)
    ]
    rows.append((None, "user_login", "reason"))
    write_suppression_list(
        make_df(spark, rows, schemas.SUPPRESSED_USERS), str(tmp_path / "list")
    )
    expected = sort_rows(
        (user_id, login or None, reason or None) for user_id, login, reason in rows
    )
    assert (
        collect_sorted_rows(read_suppression_list(spark, str(tmp_path / "list")))
        == expected
    )


@pytest.mark.parametrize("start, line_end", [("", "\n"), ("\ufeff", "\r\n")])
def test_reads_hand_edited_and_spreadsheet_suppression_lists(
    spark, tmp_path, start, line_end
):
    lines = ["user_id,user_login,reason", "7,bot,automation", ',,"a, b"', ""]
    write_lake_files(tmp_path, {"list.csv": start + line_end.join(lines)})
    actual = collect_sorted_rows(
        read_suppression_list(spark, str(tmp_path / "list.csv"))
    )
    assert actual == [(None, None, "a, b"), (7, "bot", "automation")]


@pytest.mark.parametrize(
    "content",
    ["user_id,user_login,reason\nseven,bot,x", "user_login,user_id,reason\n1,2,x"],
)
def test_malformed_suppression_list_raises(spark, tmp_path, content):
    write_lake_files(tmp_path, {"list.csv": content})
    with pytest.raises(Exception, match="list.csv"):
        read_suppression_list(spark, str(tmp_path / "list.csv")).collect()


def test_malformed_suppression_list_does_not_overwrite_stored_table(
    spark, warehouse, tmp_path
):
    write_lake_files(
        tmp_path,
        {
            "good.csv": "user_id,user_login,reason\n7,a,b",
            "bad.csv": "user_id,user_login,reason\nx,a,b",
        },
    )
    warehouse.publish("seed", read_suppression_list(spark, str(tmp_path / "good.csv")))
    with pytest.raises(Exception, match="bad.csv"):
        warehouse.publish(
            "seed", read_suppression_list(spark, str(tmp_path / "bad.csv"))
        )
    assert collect_sorted_rows(warehouse.read("seed")) == [(7, "a", "b")]


def test_intermediate_results_are_written_to_shared_directory(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir")).as_posix()
    assert all(
        shared_dir in file for file in scratch.spool(spark.range(3)).inputFiles()
    )
    assert (
        scratch.materialize(spark.range(3)).count() == 3
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )


def test_exit_cleanup_removes_only_newly_created_temp_directory(
    spark, tmp_path, monkeypatch
):
    exit_handlers = []
    monkeypatch.setattr(
        atexit,
        "register",
        lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
    )
    write_lake_files(tmp_path, {"earlier": "x"})
    temp_dir = Folder(spark, str(tmp_path)).new_temporary_child("work")
    spark.range(3).write.parquet(f"{temp_dir}/rows")
    for handler in exit_handlers:
        handler()
    assert [path.name for path in tmp_path.iterdir()] == ["earlier"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)
