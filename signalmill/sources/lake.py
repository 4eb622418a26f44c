"""Access to the NDJSON data lake, backed by either a file system or a table."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, octet_length

from signalmill.folders import Folder
from signalmill.functions.lake_paths import (
    SOURCE_FOLDER,
    is_event_file,
    path_hour,
    path_org,
)
from signalmill.operators.sieves import prefilter_by_keys, split_by_keys
from signalmill.scratch import materialize
from signalmill.sources import file_tasks
from signalmill.sources.file_tasks import StorageConfig

# Pickle the task module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)

BYTES_PER_TASK = 128 * 1024 * 1024

# Opening a file or listing a folder takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 256 * 1024

# Filters a DataFrame with a ``path`` column to the files to read.
FileFilter = Callable[[DataFrame], DataFrame]


def all_files(files: DataFrame) -> DataFrame:
    """Return ``files`` unfiltered. This is the default ``FileFilter``."""
    return files


@dataclass(frozen=True)
class LakeScope:
    """Optional partition filters: an ``org`` as it appears in paths, and an inclusive range of landing ``hours``."""

    org: str | None = None
    hours: tuple[datetime, datetime] | None = None

    def holds_file(self) -> Column:
        """Return a condition that is true when ``path`` is an event file in this scope."""
        condition = expr(is_event_file("path"))
        if self.org is not None:
            condition &= expr(path_org("path")) == self.org
        if self.hours:
            condition &= expr(path_hour("path")).between(*map(lit, self.hours))
        return condition

    def folder_test(self) -> Callable[[str], bool]:
        """Return a partition-pruning predicate that checks whether a folder overlaps the hour range."""
        bounds = [
            f"{hour.astimezone(UTC):year=%Y/month=%m/day=%d/hour=%H}".split("/")
            for hour in self.hours or ()
        ]

        def is_in_range(folder: str) -> bool:
            partition = folder.split("/")[2:6]
            return (
                not bounds
                or bounds[0][: len(partition)]
                <= partition
                <= bounds[1][: len(partition)]
            )

        return is_in_range


class Lake(Protocol):
    """Read interface for a lake's event files. All other objects are excluded."""

    def listing(self, scope: LakeScope = LakeScope()) -> DataFrame:
        """Return ``path`` and ``size_bytes`` for every event file in scope, including empty files."""

    def read(
        self, file_filter: FileFilter = all_files, scope: LakeScope = LakeScope()
    ) -> DataFrame:
        """Return ``path`` and ``content`` for the event files in scope that pass ``file_filter``."""

    def fetch(self, files: DataFrame) -> DataFrame:
        """Return ``path`` and ``content`` for a subset of the listing."""


class TableBackedLake:
    """A lake stored in a table with one ``(path, content)`` row per object, such as a backup."""

    def __init__(self, objects: DataFrame) -> None:
        self._objects = objects.select("path", "content")

    def listing(self, scope: LakeScope = LakeScope()) -> DataFrame:
        """Return ``path`` and ``size_bytes`` for every event file in scope."""
        return self.read(scope=scope).select(
            "path", octet_length("content").cast("long").alias("size_bytes")
        )

    def read(
        self, file_filter: FileFilter = all_files, scope: LakeScope = LakeScope()
    ) -> DataFrame:
        """Return ``path`` and ``content`` for the event files in scope that pass ``file_filter``."""
        return file_filter(self._objects.filter(scope.holds_file()))

    def fetch(self, files: DataFrame) -> DataFrame:
        """Return ``path`` and ``content`` for the listed ``files``. Prefiltering avoids shuffling most other files."""
        paths = materialize(files.select("path"))
        return prefilter_by_keys(self._objects, paths, ["path"]).join(
            paths.hint("merge"), "path", "left_semi"
        )


class FolderLake:
    """A lake of files under ``root``, which executors list, read and write using Spark's file system settings.

    Listing and reading use one task per ``bytes_per_task`` of estimated work, and at least one task per core.
    """

    def __init__(
        self, spark: SparkSession, root: str, bytes_per_task: int = BYTES_PER_TASK
    ) -> None:
        self._spark = spark
        self._bytes_per_task = bytes_per_task
        self.store = _resolve_storage_config(spark, str(root))

    def listing(self, scope: LakeScope = LakeScope()) -> DataFrame:
        """Recursively list ``path`` and ``size_bytes`` for the event files in scope, pruning all other folders."""
        prefix, levels = (
            (SOURCE_FOLDER, [1, 3])
            if scope.org is None
            else (f"{SOURCE_FOLDER}/org={scope.org}", [3])
        )
        return self._walk(prefix, levels, scope).filter(scope.holds_file())

    def objects(self) -> DataFrame:
        """Return ``path`` and ``size_bytes`` for every object in the lake, including non-event files."""
        return self._walk(None, [2, 3], LakeScope())

    def read(
        self, file_filter: FileFilter = all_files, scope: LakeScope = LakeScope()
    ) -> DataFrame:
        """Return ``path`` and ``content``, opening only the event files in scope that pass ``file_filter``."""
        return self.fetch(file_filter(self.listing(scope)))

    def fetch(self, files: DataFrame, skip_missing: bool = False) -> DataFrame:
        """Return ``path`` and UTF-8 ``content``, given each file's ``path`` and approximate ``size_bytes``."""
        return (
            self._shared_out(files.select("path", "size_bytes"))
            .mapInArrow(
                partial(file_tasks.read_files, self.store, skip_missing),
                "path string, content binary",
            )
            .withColumn("content", col("content").cast("string"))
        )

    def write(self, chunks: DataFrame, *order_by: str) -> None:
        """Write ``content`` to each ``path``, overwriting any existing file.

        A file may span several rows, which are sorted by ``order_by`` and concatenated. Without ``order_by``,
        ``chunks`` is evaluated more than once so that single-row files can be written without a shuffle.
        """

        def write_rows(df: DataFrame) -> None:
            self._run(
                file_tasks.write_files, df.select("path", col("content").cast("binary"))
            )

        if not order_by:
            multi_chunk_paths = materialize(
                chunks.groupBy("path").count().filter("count > 1")
            )
            chunks, single_chunk_files = split_by_keys(
                chunks, multi_chunk_paths, ["path"]
            )
            write_rows(single_chunk_files)
        write_rows(chunks.repartition("path").sortWithinPartitions("path", *order_by))

    def drop_lines(self, edits: DataFrame) -> None:
        """Remove ``line_nos`` from each file whose checksum still matches ``sha256``."""
        self._run(
            file_tasks.drop_lines,
            self._shared_out(edits.select("path", "size_bytes", "sha256", "line_nos")),
        )

    def _walk(
        self, prefix: str | None, levels: list[int], scope: LakeScope
    ) -> DataFrame:
        """List files under ``prefix``, repartitioning after each step in ``levels`` so no task lists a whole org."""

        def expand_folders(entries: DataFrame, depth: float) -> DataFrame:
            return entries.mapInArrow(
                partial(file_tasks.descend, self.store, depth, scope.folder_test()),
                entries.schema,
            )

        # Spark treats the size of an RDD-backed DataFrame as unknown. With ``range(1)`` it would estimate that
        # everything read from the lake is small enough to broadcast.
        seed_rdd = self._spark.sparkContext.parallelize([(prefix, None)], 1)
        entries = self._spark.createDataFrame(seed_rdd, "path string, size_bytes long")
        for depth in levels:
            entries = self._shared_out(expand_folders(entries, depth))
        return expand_folders(entries, math.inf)

    def _shared_out(self, entries: DataFrame) -> DataFrame:
        entries = materialize(entries)
        cost_bytes = entries.selectExpr(
            f"nvl(sum(nvl(size_bytes, 0) + {_OPEN_COST_BYTES}), 0)"
        ).first()[0]
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(cost_bytes / self._bytes_per_task),
        )
        return entries.repartition(num_partitions, "path")

    def _run(self, task: Callable, df: DataFrame) -> None:
        df.mapInArrow(partial(task, self.store), "path string").write.format(
            "noop"
        ).mode("append").save()


def _resolve_storage_config(spark: SparkSession, root: str) -> StorageConfig:
    uri = root.rstrip("/") if "://" in root else Folder(spark, root).uri
    if uri.startswith("file:"):
        return StorageConfig(uri)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return StorageConfig(
        uri,
        dict(
            conf.getValByRegex(
                r"^fs\.s3a\." if uri.startswith("s3") else r"^(dfs|fs\.viewfs)\."
            )
        ),
    )
