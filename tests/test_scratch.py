"""Tests for shared scratch directory validation on a cluster."""

import pytest

from signalmill import scratch
from signalmill.folders import Folder


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return the session with ``scratch`` patched to treat it as a multi-node cluster."""
    monkeypatch.setattr(scratch, "is_single_machine", lambda session: False)
    monkeypatch.setattr(scratch, "_SHARED", set())
    return spark


def test_mounted_directory_is_probed_once(cluster):
    def count_probes() -> int:
        return sum(name.startswith("probe") for name in checkpoint_dir.names())

    checkpoint_dir = Folder(cluster, cluster.conf.get("spark.checkpoint.dir"))
    initial_count = count_probes()
    assert (
        scratch.spool(cluster.range(5)).count()
        == scratch.materialize(cluster.range(5)).count()
        == 5
    )
    assert count_probes() == initial_count + 1


def test_rejects_executor_local_directory(cluster, monkeypatch):
    original_names = Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: [
            name for name in original_names(folder) if "part-00001" not in name
        ],
    )
    with pytest.raises(RuntimeError, match="not the same folder"):
        scratch.spool(cluster.range(5))
