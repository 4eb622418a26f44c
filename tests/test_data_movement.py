"""Tests for how many rows the jobs shuffle and rewrite on small incremental changes. All events are synthetic."""

import pyarrow.parquet as pq
import pytest

from signalmill import Settings, schemas
from signalmill.operators import incremental, sieves
from signalmill.plans import daily, erasure, load, models
from signalmill.sources import tables
from signalmill.sources.lake import FolderLake, TableBackedLake
from signalmill.sources.warehouse import Warehouse
from tests.builders import (
    event,
    make_df,
    lake_path,
    write_lake_files,
    make_raw_df,
    suppression_list,
    utc,
)
from tests.comparing import sort_rows, collect_sorted_rows

SETTINGS = Settings(as_of=utc("2025-04-01T06:00"))
STORED_EVENTS = [event(i, user=i) for i in range(200)]


def measure_max_shuffle_rows(df, column=""):
    """Execute ``df`` and return the row count of the largest shuffle whose schema contains ``column``."""

    def iter_shuffle_row_counts(node):
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_row_counts(node.plan())
        if node.nodeName() == "Exchange" and column in node.schema().catalogString():
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_row_counts(node.children().apply(index))

    measured_df = df.select("*")
    measured_df.collect()
    return max(
        iter_shuffle_row_counts(
            measured_df._jdf.queryExecution().executedPlan().executedPlan()
        ),
        default=0,
    )


def spy_on_first_arg(monkeypatch, module, name):
    """Patch a module's function and return a list that captures the first argument of each call."""
    captured, original = [], getattr(module, name)

    def spy(first_arg, *args, **kwargs):
        captured.append(first_arg)
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return captured


def lake_files(spark, files):
    """Build a DataFrame with one row per file from a mapping of ``(org, name)`` to lines."""
    rows = [(lake_path(*file), "\n".join(lines)) for file, lines in files.items()]
    return make_df(spark, rows, "path string, content string")


@pytest.fixture
def crowded_sieves(monkeypatch):
    """Shrink the hash space so that most keys collide."""
    monkeypatch.setattr(sieves, "_HASH_VALUES", 8)


def test_merge_shuffles_only_stored_keys_that_may_match(spark, warehouse, monkeypatch):
    raw = warehouse.table("raw_events")
    raw.replace(make_raw_df(spark, STORED_EVENTS))
    materialized_dfs = spy_on_first_arg(monkeypatch, tables, "materialize")
    raw.merge(make_raw_df(spark, [event(7, user=999), event(200)]))
    assert (
        raw.read().count() == 201 and measure_max_shuffle_rows(materialized_dfs[0]) == 2
    )


@pytest.mark.parametrize("key_type", ["long", "int"])
def test_delete_is_exact_despite_hash_collisions(
    spark, tmp_path, crowded_sieves, key_type
):
    table = tables.Table(spark, str(tmp_path / "table"), ["k"])
    table.replace(make_df(spark, [(k,) for k in (None, 3, *range(40))], "k long"))
    table.delete(make_df(spark, [(None,), (3,), (20,), (99,)], f"k {key_type}"))
    assert collect_sorted_rows(table.read()) == sort_rows(
        [(k,) for k in range(40) if k not in (3, 20)]
    )


def test_erasure_rewrites_each_event_table_once(spark, lake, warehouse, monkeypatch):
    raw = warehouse.publish(models.RAW, make_raw_df(spark, STORED_EVENTS).coalesce(1))
    models.build_models(raw, suppression_list(spark, 7), warehouse, SETTINGS)
    spooled_dfs = spy_on_first_arg(monkeypatch, erasure, "look_up")
    erasure.erase_users(suppression_list(spark, 7), lake, warehouse, SETTINGS)
    for table in map(warehouse.table, (models.RAW, models.STAGED, models.ENRICHED)):
        assert table.read().count() == 199 and table.written_since(1).isEmpty()
    assert max(df.count() for df in spooled_dfs) == 1


def test_correction_is_merged_when_counts_and_load_times_are_unchanged(
    spark, warehouse
):
    table = warehouse.table(models.STAGED)
    for user_id in (1, 2):
        raw = make_raw_df(spark, [event(1, user=user_id), event(2, user=5)])
        models.update_incrementally(
            table, raw, models.stage_events, lookback_days=1, if_changed=True
        )
        assert collect_sorted_rows(table.read(), "event_id", "user_id") == [
            ("1", user_id),
            ("2", 5),
        ]


def test_merge_actions_do_not_shuffle_inserted_rows(no_broadcasts, tmp_path):
    raw = Warehouse(no_broadcasts, str(tmp_path)).table("raw_events")
    raw.replace(make_raw_df(no_broadcasts, STORED_EVENTS[:100]))
    raw.merge(make_raw_df(no_broadcasts, STORED_EVENTS[98:]))
    actions = raw.with_merge_actions(1)
    assert collect_sorted_rows(actions.groupBy("merge_action").count()) == [
        ("inserted", 100),
        ("kept", 98),
        ("updated", 2),
    ]
    assert measure_max_shuffle_rows(actions) == 2


def test_sparse_left_join_matches_regular_join_despite_hash_collisions(
    spark, crowded_sieves
):
    left_df = make_df(
        spark, [(k, "left") for k in (None, 3, *range(40))], "k long, a string"
    )
    right_df = make_df(
        spark, [(None, "w"), (3, "x"), (3, "y"), (99, "z")], "k long, b string"
    )
    assert collect_sorted_rows(
        sieves.sparse_left_join(left_df, right_df, ["k"])
    ) == collect_sorted_rows(left_df.join(right_df, "k", "left"))


def test_load_shuffles_only_lines_of_duplicate_events(no_broadcasts):
    corrected = event(0, user=999)
    files = lake_files(
        no_broadcasts, {("a", "a"): STORED_EVENTS, ("a", "b"): [corrected]}
    )
    raw_df = load.validate_files(files).raw_rows(SETTINGS.as_of)
    assert collect_sorted_rows(raw_df, "payload") == sort_rows(
        [(line,) for line in (corrected, *STORED_EVENTS[1:])]
    )
    assert 1 <= measure_max_shuffle_rows(raw_df, "line:") <= 2


def test_failed_org_does_not_shuffle_lines_of_other_orgs(no_broadcasts):
    # Intentionally corrupt: the first line of org b is invalid JSON.
    files = lake_files(
        no_broadcasts,
        {("a", "a"): STORED_EVENTS, ("b", "a"): ["{", event(0, user=999), event(200)]},
    )
    raw_df = load.validate_files(files).raw_rows(SETTINGS.as_of)
    assert collect_sorted_rows(raw_df, "payload") == sort_rows(
        [(line,) for line in STORED_EVENTS]
    )
    assert measure_max_shuffle_rows(raw_df, "line:") == 3


def test_deduplication_is_unaffected_by_hash_collisions(spark, crowded_sieves):
    corrected = event(0, user=999)
    files = {("a", f"{i:02}"): [STORED_EVENTS[i]] for i in range(40)} | {
        ("a", "z"): [corrected]
    }
    # Intentionally corrupt: the first file of org b is invalid JSON.
    files |= {("b", "a"): ["{"], ("b", "b"): [event(1, user=999), event(200)]}
    raw_df = load.validate_files(lake_files(spark, files)).raw_rows(SETTINGS.as_of)
    assert collect_sorted_rows(raw_df, "payload") == sort_rows(
        [(line,) for line in (corrected, *STORED_EVENTS[1:40])]
    )


def test_full_pipeline_compresses_parsed_lines_with_zstd(
    spark, lake, warehouse, tmp_path, monkeypatch
):
    write_lake_files(tmp_path / "lake", {lake_path("a", "a"): STORED_EVENTS})
    committed_loads = spy_on_first_arg(monkeypatch, load, "commit_rows")
    daily.run_all(
        make_df(spark, [], schemas.FEED_PAGES),
        suppression_list(spark, 7),
        lake,
        warehouse,
        SETTINGS,
    )
    footers = [
        pq.read_metadata(path) for path in committed_loads[0].parsed.inputFiles()
    ]
    assert {
        footer.row_group(0).column(2).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert warehouse.read(models.FACT).count() == 200


def test_replay_avoids_shuffling_all_stored_ids_or_new_payloads(
    no_broadcasts, tmp_path, monkeypatch
):
    warehouse = Warehouse(no_broadcasts, str(tmp_path))
    warehouse.publish(models.RAW, make_raw_df(no_broadcasts, STORED_EVENTS[:190]))
    lake = TableBackedLake(
        lake_files(
            no_broadcasts, {("a", "a"): [event(0, user=999), *STORED_EVENTS[189:]]}
        )
    )
    materialized_dfs = spy_on_first_arg(monkeypatch, incremental, "materialize")
    effects = load.replay_window(
        lake, warehouse, utc("2000-01-01"), utc("2100-01-01"), SETTINGS.as_of
    )
    assert collect_sorted_rows(effects.groupBy("effect").count()) == [
        ("changed", 1),
        ("inserted", 10),
        ("unchanged", 1),
    ]
    assert (
        measure_max_shuffle_rows(materialized_dfs[0]) == 12
        and measure_max_shuffle_rows(effects, "payload:") == 2
    )


def test_load_shuffles_only_incoming_event_ids(no_broadcasts, tmp_path, monkeypatch):
    warehouse = Warehouse(no_broadcasts, str(tmp_path / "warehouse"))
    warehouse.publish(models.RAW, make_raw_df(no_broadcasts, STORED_EVENTS[:190]))
    write_lake_files(tmp_path / "lake", {lake_path("a", "a"): STORED_EVENTS[189:]})
    materialized_dfs = spy_on_first_arg(monkeypatch, tables, "materialize")
    load_result = load.load_lake(
        FolderLake(no_broadcasts, str(tmp_path / "lake")), warehouse, SETTINGS.as_of
    )
    assert collect_sorted_rows(warehouse.read(models.RAW), "payload") == sort_rows(
        [(line,) for line in STORED_EVENTS]
    )
    assert (
        measure_max_shuffle_rows(materialized_dfs[0]) == 11
        and measure_max_shuffle_rows(load_result.raw_rows(SETTINGS.as_of), "line:") == 0
    )


def test_lake_write_shuffles_only_files_split_across_rows(spark, lake, monkeypatch):
    single_row_files = lake_files(
        spark, {("a", str(i)): [line] for i, line in enumerate(STORED_EVENTS)}
    )
    file_chunk = lake_files(spark, {("b", "a"): [STORED_EVENTS[0], ""]})
    written_dfs, original_run = [], lake._run

    def spy(task, df):
        written_dfs.append(df)
        original_run(task, df)

    monkeypatch.setattr(lake, "_run", spy)
    lake.write(file_chunk.union(single_row_files).union(file_chunk))
    assert collect_sorted_rows(lake.read()) == sort_rows(
        [
            *collect_sorted_rows(single_row_files),
            (lake_path("b", "a"), f"{STORED_EVENTS[0]}\n" * 2),
        ]
    )
    assert max(measure_max_shuffle_rows(df, "content:") for df in written_dfs) == 2


def test_recorded_files_in_table_backed_lake_are_not_shuffled(spark, warehouse):
    files = lake_files(
        spark, {("a", str(i)): [line] for i, line in enumerate(STORED_EVENTS)}
    )
    pending_path = lake_path("a", "7")
    load.record_files(
        files.filter(files.path != pending_path), warehouse, SETTINGS.as_of
    )
    pending_df = load.list_pending_files(TableBackedLake(files), warehouse)
    assert (
        collect_sorted_rows(pending_df) == [(pending_path, STORED_EVENTS[7])]
        and measure_max_shuffle_rows(pending_df, "content:") == 1
    )
