"""Tests for streaming queries under restarts, replayed micro-batches and out-of-order input."""

from pathlib import Path

import pytest

from signalmill import Settings, schemas
from signalmill.operators.backlog import filter_unprocessed_files
from signalmill.sources.tables import Table
from signalmill.streaming import users
from tests.builders import make_df, suppression_list, utc
from tests.comparing import get_physical_plan, collect_sorted_rows

SETTINGS = Settings(as_of=utc("2025-04-01T06:00"))


@pytest.fixture
def checkpoint(tmp_path: Path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def inbox(tmp_path: Path) -> str:
    return str(tmp_path / "inbox")


def test_file_ledger_is_not_broadcast(spark, warehouse):
    warehouse.table("file_ledger").merge(
        make_df(spark, [("old", SETTINGS.as_of)], schemas.FILE_LEDGER)
    )
    pending_df = filter_unprocessed_files(
        make_df(spark, [("old",), ("new",)], "path string"),
        warehouse.read("file_ledger"),
    )
    assert collect_sorted_rows(pending_df) == [
        ("new",)
    ] and "Broadcast" not in get_physical_plan(pending_df)
