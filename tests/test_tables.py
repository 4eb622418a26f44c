"""Tests for versioned tables and incremental operators."""

import random
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from signalmill import folders
from signalmill.operators import incremental
from signalmill.plans.models import update_incrementally
from signalmill.session import clone_session
from signalmill.sources import tables
from signalmill.sources.tables import Table
from tests.builders import with_failing_task, read_files_recursively, make_df, utc
from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows

KEY_VALUE_SCHEMA = "k string, v long"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), ["k"])


def test_upserts_and_deletes_match_dict_model(spark, table):
    rng, state, history = random.Random(2), {}, {}
    for _ in range(10):
        batch = {
            key: rng.choice([None, 0, 1, 2])
            for key in rng.sample([None, "", "a", "A", "b", "c"], 3)
        }
        table.merge(
            make_df(spark, batch.items(), KEY_VALUE_SCHEMA), delete_if=col("v") == 0
        )
        state = {key: value for key, value in (state | batch).items() if value != 0}
        history[table.version()] = state
        assert collect_sorted_rows(spark.sql(table.sql())) == sort_rows(state.items())
    for version, expected in history.items():
        assert collect_sorted_rows(table.read(version)) == sort_rows(expected.items())


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    failing_df = spark.range(9).selectExpr(
        "CAST(id AS STRING) AS k", "if(id < 8, id, raise_error('lost')) AS v"
    )
    for write in (table.merge, table.replace):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
        assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.merge(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_uncommitted_rows_are_not_visible(spark, table, tmp_path):
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    make_df(spark, [("a", 9)], KEY_VALUE_SCHEMA).write.parquet(
        str(tmp_path / "table" / "v2" / "rows")
    )
    table.merge(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_merge_rewrites_only_matching_files_and_preserves_adopted_files(
    spark, table, tmp_path
):
    adopted_dir = tmp_path / "old data%20"
    original_df = spark.range(100, numPartitions=4).selectExpr(
        "string(id) AS k", "id AS v"
    )
    original_df.write.parquet(str(adopted_dir))
    files_before = read_files_recursively(adopted_dir)
    table.adopt(str(adopted_dir), original_df.schema)
    table.merge(make_df(spark, [("7", -7), ("new", 0)], KEY_VALUE_SCHEMA))
    for df in (table.read(), spark.sql(table.sql())):
        assert df.count() == 101 and collect_sorted_rows(df.filter("k = '7'")) == [
            ("7", -7)
        ]
    assert spark.read.parquet(str(tmp_path / "table" / "v2" / "kept")).count() == 24
    assert read_files_recursively(adopted_dir) == files_before

    table.merge(make_df(spark, [("newer", 0)], KEY_VALUE_SCHEMA))
    assert not (tmp_path / "table" / "v3" / "kept").exists()


@pytest.mark.parametrize("change", ["merge", "delete"])
def test_unchanged_rows_are_copied_without_shuffle(
    no_broadcasts, tmp_path, monkeypatch, change
):
    table = Table(no_broadcasts, str(tmp_path / "table"), ["k"])
    plans = {}
    table.replace(
        no_broadcasts.range(200, numPartitions=2).selectExpr(
            "string(id) AS k", "id AS v"
        )
    )
    original_write = table._write

    def capture_plan(df, name, *args):
        plans[name] = get_physical_plan(df)
        return original_write(df, name, *args)

    monkeypatch.setattr(table, "_write", capture_plan)
    getattr(table, change)(
        make_df(no_broadcasts, [("63", -1), ("164", -1)], KEY_VALUE_SCHEMA)
    )
    assert collect_sorted_rows(table.read().filter("v >= 0"), "v") == sort_rows(
        [(v,) for v in range(200) if v not in (63, 164)]
    )
    assert not re.search(r"\b(Exchange|Sort)\b", plans["v2/kept"])


def test_batched_delete_handles_files_split_across_tasks(spark, tmp_path, monkeypatch):
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "2k"})
    rows = [(str(v % 500) if v % 7 else None, v) for v in range(900)]
    (tmp_path / "original").mkdir()
    for file_index in range(3):
        arrow_table = pa.Table.from_pylist(
            [{"k": k, "v": v} for k, v in rows[file_index::3]]
        )
        pq.write_table(
            arrow_table,
            tmp_path / "original" / f"{file_index}.parquet",
            row_group_size=70,
        )
    keys_to_delete = [None, *map(str, range(0, 500, 3))]
    keys_df = make_df(session, [(key, 0) for key in keys_to_delete], KEY_VALUE_SCHEMA)
    table = Table(session, str(tmp_path / "table"), ["k"])
    table.adopt(str(tmp_path / "original"), keys_df.schema)
    monkeypatch.setattr(tables, "WORDS_AT_ONCE", 10)
    table.delete(keys_df)
    assert collect_sorted_rows(table.read()) == sort_rows(
        [row for row in rows if row[0] not in keys_to_delete]
    )


def test_files_have_zstd_compression_and_timestamp_stats_regardless_of_session_config(
    spark, tmp_path
):
    session = clone_session(spark, {"spark.sql.parquet.outputTimestampType": "INT96"})
    df = make_df(session, [("a", utc("2024-01-09"))], "k string, loaded_at timestamp")
    Table(session, str(tmp_path / "table"), ["k"]).replace(df.coalesce(1))
    [file] = tmp_path.rglob("*.parquet")
    column_metadata = pq.read_metadata(file).row_group(0).column(1)
    assert (
        column_metadata.compression == "ZSTD"
        and column_metadata.statistics.max == utc("2024-01-09")
    )


def test_read_after_merges_requires_no_shuffle_or_join(no_broadcasts, tmp_path):
    table = Table(no_broadcasts, str(tmp_path / "table"), ["k"])
    for value in range(4):
        table.merge(
            make_df(
                no_broadcasts, [("a", value), (str(value), value)], KEY_VALUE_SCHEMA
            ).repartition(2)
        )
    assert collect_sorted_rows(table.read()) == [
        ("0", 0),
        ("1", 1),
        ("2", 2),
        ("3", 3),
        ("a", 3),
    ]
    assert "Exchange" not in get_physical_plan(
        table.read()
    ) and "Join" not in get_physical_plan(table.read())


def test_deleting_missing_keys_is_noop(spark, table):
    table.delete(make_df(spark, [("a",)], "k string"))
    assert not table.exists()
    table.replace(make_df(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA))
    for _ in range(2):
        table.delete(make_df(spark, [("a",), ("a",), ("c",)], "k string"))
        assert (table.version(), collect_sorted_rows(table.read())) == (2, [("b", 1)])
    assert table.merged_since(1) is None


def test_change_tracking_survives_compaction_but_not_replace(spark, table):
    table.replace(make_df(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA))
    table.merge(
        make_df(spark, [("b", 2), ("c", 2)], KEY_VALUE_SCHEMA), notes={"seen": 5}
    )
    table.compact()
    assert table.notes() == {"seen": 5}
    table.merge(make_df(spark, [("c", 3)], KEY_VALUE_SCHEMA))
    actions_df = table.with_merge_actions(1)
    assert collect_sorted_rows(actions_df) == [
        ("a", 1, "kept"),
        ("b", 2, "updated"),
        ("c", 3, "inserted"),
    ]
    assert table.merged_since(table.version()).isEmpty()
    table.replace(make_df(spark, [], KEY_VALUE_SCHEMA))
    assert table.merged_since(1) is None


def test_expire_deletes_current_run_files_and_only_reports_earlier_ones(
    spark, table, tmp_path, monkeypatch
):
    table.replace(
        make_df(spark, [("a", 0), ("b", 0)], KEY_VALUE_SCHEMA).repartitionByRange(
            2, "k"
        )
    )
    previous_run_files = read_files_recursively(tmp_path / "table" / "v1")
    monkeypatch.setattr(folders, "_OWN_FOLDERS", set())
    for value in (1, 2):
        table.merge(make_df(spark, [("a", value)], KEY_VALUE_SCHEMA))

    [superseded_path] = table.expire()
    assert "/v1/rows/part-" in superseded_path and table.superseded_locations() == [
        superseded_path
    ]
    assert (
        read_files_recursively(tmp_path / "table" / "v1") == previous_run_files
        and not (tmp_path / "table" / "v2").exists()
    )
    shutil.copytree(
        tmp_path / "table",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(superseded_path.rpartition("/")[2]),
    )
    assert collect_sorted_rows(Table(spark, str(tmp_path / "copy"), ["k"]).read()) == [
        ("a", 2),
        ("b", 0),
    ]


def test_superseded_adopted_files_are_reported_but_not_deleted(spark, table, tmp_path):
    df = make_df(spark, [("a", 0), ("b", 0)], KEY_VALUE_SCHEMA)
    df.repartitionByRange(2, "k").write.parquet(str(tmp_path / "original"))
    files_before = read_files_recursively(tmp_path / "original")
    table.adopt(str(tmp_path / "original"), df.schema)
    table.delete(df.filter("k = 'a'"))
    assert ["/original/part-" in location for location in table.expire()] == [True]
    table.delete(df)
    assert (
        f"file:{tmp_path}/original" in table.expire() and "original" not in table.sql()
    )
    assert read_files_recursively(tmp_path / "original") == files_before


@pytest.mark.parametrize("partition_by", [(), ("k",)])
def test_failed_publish_preserves_existing_table(spark, warehouse, partition_by):
    warehouse.publish(
        "mart", make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), partition_by
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.publish(
            "mart",
            with_failing_task(make_df(spark, [("x", 9)], KEY_VALUE_SCHEMA)),
            partition_by,
        )
    assert collect_sorted_rows(warehouse.read("mart")) == [("a", 1)]
    assert collect_sorted_rows(
        warehouse.publish(
            "mart", make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA), partition_by
        )
    ) == [("b", 2)]
    warehouse.publish("mart", make_df(spark, [], KEY_VALUE_SCHEMA), partition_by)
    assert collect_sorted_rows(spark.sql(warehouse.table("mart").sql()), "k", "v") == []


def test_merge_rejects_unmanaged_parquet_directory(spark, table, tmp_path):
    make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA).write.parquet(str(tmp_path / "table"))
    with pytest.raises(FileExistsError, match="adopt"):
        table.merge(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))


def test_missing_table_reads_as_empty_only_with_declared_schema(table, warehouse):
    assert warehouse.read("file_ledger").isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_merge_evolves_schema_for_added_dropped_and_retyped_columns(spark, table):
    old_df = make_df(
        spark, [("a", "1", "x"), ("b", "2", "y")], "k string, v string, dropped string"
    )
    new_df = make_df(spark, [("b", True, 3)], "k string, added boolean, v long")
    schema_diff = incremental.diff_schemas(old_df.schema, new_df.schema)
    assert (schema_diff.added, schema_diff.dropped, schema_diff.retyped) == (
        ("added",),
        ("dropped",),
        ("v",),
    )
    table.replace(old_df)
    table.merge(new_df)
    assert table.read().dtypes == new_df.dtypes
    assert collect_sorted_rows(table.read()) == [("a", None, 1), ("b", True, 3)]


def test_lookback_includes_cutoff_and_does_not_delete_rows(spark, table):
    load_times = {
        "outside": "2024-01-08T23:59:59.999999",
        "edge": "2024-01-09",
        "latest": "2024-01-10",
    }
    source_df = make_df(
        spark,
        [(key, utc(loaded_at)) for key, loaded_at in load_times.items()],
        "k string, loaded_at timestamp",
    )
    update_incrementally(
        table, source_df, lambda df: df.withColumn("v", lit(1)), lookback_days=1
    )
    update_incrementally(
        table,
        source_df.filter("k != 'latest'"),
        lambda df: df.withColumn("v", lit(2)),
        1,
    )
    assert collect_sorted_rows(table.read(), "k", "v") == [
        ("edge", 2),
        ("latest", 1),
        ("outside", 1),
    ]
    assert incremental.lookback_cutoff(source_df.filter("false"), 1) == utc(
        "1900-01-01"
    )
