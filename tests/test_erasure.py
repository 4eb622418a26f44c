"""Tests for erasing user data from the file system and warehouse tables."""

import pyarrow.parquet as pq
import pytest

from signalmill import Settings, folders
from signalmill.plans import erasure, models
from signalmill.plans.load import load_lake
from tests.builders import event, lake_path, write_lake_files, suppression_list, utc

SETTINGS = Settings(as_of=utc("2025-04-01T06:00"))
GONE = event(1, user=" 7", login="forgetme")
STAYS = event(2, user=8)


def test_files_from_previous_runs_are_listed_for_removal(
    spark, lake, warehouse, tmp_path, monkeypatch
):
    write_lake_files(tmp_path / "lake", {lake_path("a", "a"): [GONE]})
    load_lake(lake, warehouse, SETTINGS.as_of)
    monkeypatch.setattr(folders, "_OWN_FOLDERS", set())
    [leftover_path] = erasure.erase_users(
        suppression_list(spark, 7), lake, warehouse, SETTINGS
    ).leftovers
    assert (
        leftover_path.endswith("raw_events/v1") and warehouse.read(models.RAW).isEmpty()
    )
