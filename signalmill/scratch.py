"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from signalmill.folders import Folder
from signalmill.session import configured, is_single_machine

_SETTING = "spark.checkpoint.dir"

# Optimize skewed joins even at the cost of an extra shuffle, including in externally created sessions.
_WHILE_STORING = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
_WHILE_SPOOLING = _WHILE_STORING | {
    # Shuffle files are no longer needed after the write, so clean them up to free executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Write options for JSON-heavy data, which even the fastest zstd level compresses much better than Snappy.
TIGHTLY_PACKED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Directories known to be accessible from all executors.
_SHARED: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset.

    Such a session gets a new temporary folder, which is removed when the application ends. On a cluster a
    ``file:`` folder is tried out once, and refused if it is not the same folder on every machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="signalmill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if shared_dir not in _SHARED and not is_single_machine(spark):
        _require_shared_storage(spark, shared_dir)
        _SHARED.add(shared_dir)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. Data written there persists as long as that directory does."""
    return (
        f"{get_shared_dir(spark).rstrip('/')}/signalmill/{purpose}-{uuid.uuid4().hex}"
    )


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    return Folder(spark, f"{get_shared_dir(spark)}/signalmill").new_temporary_child(
        purpose
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint for reuse by downstream steps."""
    get_shared_dir(rows.sparkSession)
    with configured(rows.sparkSession, _WHILE_STORING):
        return rows.checkpoint()


def spool(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to temporary Parquet files using ``options``, and read them back.

    This has more startup overhead than :func:`materialize`, but allows column pruning and gives the
    optimizer accurate size statistics. A checkpoint keeps the size estimate, which iterative self-joins inflate.
    """
    location = f"{create_temp_dir(rows.sparkSession, 'spool')}/rows"
    with configured(rows.sparkSession, _WHILE_SPOOLING):
        rows.write.options(**options).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _require_shared_storage(spark: SparkSession, location: str) -> None:
    """Verify that a ``file:`` location is shared by writing one probe file per core.

    Data written to executor-local disks would otherwise be silently read back as empty.
    """
    folder = Folder(spark, location)
    if folder.uri.startswith("file:"):
        probe_path = f"{folder.new_temporary_child('probe')}/rows"
        num_tasks = spark.sparkContext.defaultParallelism
        spark.range(num_tasks, numPartitions=num_tasks).write.csv(probe_path)
        if (
            sum(name.startswith("part-") for name in Folder(spark, probe_path).names())
            < num_tasks
        ):
            raise RuntimeError(
                f"{_SETTING} names {location}, which is not the same folder on all executors"
            )
