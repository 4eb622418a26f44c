"""Versioned Parquet tables with atomic overwrites and upserts by key."""

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import StructType

from signalmill.folders import Folder
from signalmill.frames import create_empty_df, union_all
from signalmill.functions.syntax import identifier, quoted
from signalmill.operators.bit_sets import WORDS_AT_ONCE, build_bit_set, join_bit_set
from signalmill.operators.incremental import (
    diff_schemas,
    null_safe_join_condition,
    sync_columns,
    anti_join_on_key,
)
from signalmill.operators.sieves import prefilter_by_keys, sparse_left_join
from signalmill.scratch import TIGHTLY_PACKED, materialize
from signalmill.session import configured

log = logging.getLogger(__name__)

_VERSION = "_version"
_FILE = "_file"
_FILE_ID = "_file_id"
_ROW = "_row"
_COMMIT_FILE = "commit.json"
_VERSION_FOLDER = re.compile(r"v(\d+)")

# Each partition gets its own files anyway, so coalescing small tasks would only reduce write parallelism.
_KEEP_SMALL_TASKS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
# By default, Spark launches one listing task per folder.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Spark's default timestamp encoding has no min/max statistics, which prevents data skipping in lookback queries.
_TIMES_WITH_STATISTICS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Maps each Parquet folder to its logically deleted files. Folders managed by the table use relative paths so
# the table can be moved; an adopted (external) folder uses its full URI.
Folders = dict[str, list[str]]


@dataclass(frozen=True)
class _Commit:
    """The manifest of one table version. ``rebuilt_at`` is the version of the last replace, adopt or delete."""

    version: int
    rebuilt_at: int
    schema: dict
    folders: Folders
    notes: dict = field(default_factory=dict)
    adopted: str | None = None


class Table:
    """A versioned table built on plain Parquet, which has neither transactions nor ``MERGE INTO``.

    Each write adds a version folder that becomes visible once its commit file exists, so a failed write leaves
    the table unchanged. Merges are copy-on-write: they rewrite only files with matching keys, without shuffling
    their rows, so reads are plain scans. Compaction clusters files by ``clustered_by``. Concurrent writers are
    not supported.

    ``empty_schema`` allows a table with no commits to be read as empty. ``on_commit`` is called after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        empty_schema: StructType | None = None,
        clustered_by: Sequence[str] = (),
        on_commit: Callable[["Table"], None] | None = None,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self._folder = Folder(spark, location)
        self._empty_schema = empty_schema
        self._order = [*clustered_by, *key]
        self._on_commit = on_commit

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._latest() is not None

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        commit = self._latest()
        return commit.version if commit else 0

    def notes(self) -> dict:
        """Return the custom metadata stored with the latest commit."""
        commit = self._latest()
        return commit.notes if commit else {}

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot of the table at ``version`` (default: latest), unaffected by later writes."""
        return self._scan(self._readable(version)).drop(_VERSION, _FILE)

    def written_since(self, version: int, end_version: int | None = None) -> DataFrame:
        """Return the rows of ``read(end_version)`` written after ``version``, without scanning older folders."""
        commit = self._readable(end_version)
        newer = {
            name: deleted
            for name, deleted in commit.folders.items()
            if _parse_folder_version(name) > version
        }
        return (
            self._scan(replace(commit, folders=newer))
            .filter(col(_VERSION) > version)
            .drop(_VERSION, _FILE)
        )

    def merged_since(
        self, version: int, end_version: int | None = None
    ) -> DataFrame | None:
        """Return :meth:`written_since` if only merges have changed the data since ``version``, otherwise None."""
        return (
            self.written_since(version, end_version)
            if self._readable(end_version).rebuilt_at <= version
            else None
        )

    def with_merge_actions(self, version: int) -> DataFrame:
        """Return current rows with their ``merge_action`` since ``version``: ``inserted``, ``updated`` or ``kept``."""
        unchanged = (
            self._scan(self._readable(None))
            .filter(f"nvl({_VERSION}, 0) <= {version}")
            .drop(_VERSION, _FILE)
        )
        upserts = self.written_since(version)
        matched = prefilter_by_keys(self.read(version), upserts, self.key).join(
            upserts.hint("merge"), self.key, "left_semi"
        )
        updated_keys = materialize(
            matched.selectExpr(*self.key, "'updated' AS merge_action")
        )
        labelled = sparse_left_join(upserts, updated_keys, self.key).fillna(
            {"merge_action": "inserted"}
        )
        return unchanged.withColumn("merge_action", lit("kept")).unionByName(labelled)

    def sql(self) -> str:
        """Return a SQL query that reads the latest version from any session."""
        commit = self._readable(None)

        def build_select_list(stored_columns: Sequence[str]) -> str:
            exprs = {
                name: identifier(name) if name in stored_columns else "NULL"
                for name in schema.names
            }
            casts = (
                f"CAST({exprs[column.name]} AS {column.dataType.simpleString()})"
                for column in schema
            )
            return ", ".join(
                f"{expr} AS {identifier(name)}"
                for expr, name in zip(casts, exprs, strict=True)
            )

        schema = StructType.fromJson(commit.schema)
        selects = []
        for is_managed, names, condition in _plan_scans(commit.folders):
            path = (
                self._folder.child(f"{{{','.join(names)}}}") if is_managed else names[0]
            )
            stored_columns = (
                schema.names if is_managed else self.spark.read.parquet(path).columns
            )
            selects.append(
                f"SELECT {build_select_list(stored_columns)} FROM parquet.{identifier(path)} WHERE {condition}"
            )
        return (
            " UNION ALL ".join(selects) or f"SELECT {build_select_list([])} WHERE false"
        )

    def adopt(self, location: str, schema: StructType) -> None:
        """Make the table a shallow clone of existing Parquet data. The source files are never moved or modified."""
        version = self._new_version()
        source = Folder(self.spark, location).uri
        self._folder.make_own(f"v{version}")
        self._commit(
            _Commit(version, version, schema.jsonValue(), {source: []}, adopted=source)
        )

    def replace(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``. Only tables without a key can be partitioned."""
        if partition_by and self.key:
            raise ValueError("a table with a key is clustered, not partitioned")
        version = self._new_version()
        # Rebalancing writes one file per small partition and splits skewed partitions across several files.
        output = (
            df.hint("rebalance", *partition_by)
            if partition_by
            else self._stamped(df, version)
        )
        with configured(self.spark, _KEEP_SMALL_TASKS if partition_by else {}):
            folders = self._write(output, f"v{version}/rows", partition_by)
        self._commit(
            _Commit(version, version, df.schema.jsonValue(), folders, dict(notes or {}))
        )

    def merge(
        self,
        df: DataFrame,
        delete_if: Column | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert ``df`` into the table. Keys must be unique within ``df``.

        Rows matching ``delete_if`` delete their key instead. The table is created if it does not exist.
        If the schema has changed, the table is rewritten once with the new schema.
        """
        upserts, commit = df, self._latest()
        if delete_if is not None:
            df = materialize(df)
            upserts = df.filter(~delete_if.eqNullSafe(True))
        if commit is None:
            self.replace(upserts, notes)
        elif schema_changes := diff_schemas(
            StructType.fromJson(commit.schema), df.schema
        ):
            log.info(
                "%s follows its changed model: %s", self._folder.uri, schema_changes
            )
            retained = anti_join_on_key(
                sync_columns(self.read(), df.schema), df, self.key
            )
            self.replace(retained.unionByName(upserts), notes)
        else:
            version = self._new_version()
            new_folders = self._write(
                self._stamped(upserts, version), f"v{version}/rows"
            )
            keys = (
                self._scan(replace(commit, folders=new_folders))
                if delete_if is None
                else df
            )
            folders = self._without(commit, keys, version) | new_folders
            self._commit(
                replace(
                    commit, version=version, folders=folders, notes=dict(notes or {})
                )
            )

    def delete(self, keys: DataFrame) -> None:
        """Delete rows matching ``keys``, which is evaluated more than once. Nothing is written if no rows match."""
        if commit := self._latest():
            version = self._new_version()
            if (folders := self._without(commit, keys, version)) != commit.folders:
                self._commit(
                    replace(
                        commit, version=version, rebuilt_at=version, folders=folders
                    )
                )

    def compact(self) -> None:
        """Rewrite a keyed table into one folder of evenly sized files. Run this after many small merges."""
        commit = self._readable(None)
        version = self._new_version()
        df = self._scan(commit).drop(_FILE).repartitionByRange(*self._order)
        self._commit(
            replace(
                commit, version=version, folders=self._write(df, f"v{version}/kept")
            )
        )

    def superseded_locations(self, version: int | None = None) -> list[str]:
        """List the managed folders and files no longer referenced from ``version`` (default: latest) onwards."""
        return list(map(self._folder.child, self._superseded(version)))

    def expire(self) -> list[str]:
        """Delete superseded data written by this run and return the other superseded paths for manual cleanup."""
        commit = self._readable(None)
        remaining = [
            self._folder.child(name)
            for name in self._superseded(None)
            if not self._folder.remove_own(name)
        ]
        return remaining + (
            commit.folders.get(commit.adopted, [commit.adopted])
            if commit.adopted
            else []
        )

    def _without(self, commit: _Commit, keys: DataFrame, version: int) -> Folders:
        """Rewrite the files that contain ``keys`` without the matching rows, and return the updated folder mapping.

        Only candidate keys are shuffled, to find the row positions to exclude when copying each affected file.
        """
        target = self._scan(commit, numbered=True).withColumn(_FILE_ID, xxhash64(_FILE))
        # Spark greatly underestimates the size of keys read from compressed files and would broadcast them.
        source_keys = keys.select(*self.key).hint("merge").alias("given")
        candidates = prefilter_by_keys(target, keys, self.key).alias("stored")
        matched = candidates.join(
            source_keys,
            null_safe_join_condition("stored", "given", self.key),
            "left_semi",
        )
        delete_bitmap = materialize(build_bit_set(matched, _ROW, [_FILE_ID]))
        # This collects one row per file, comparable to the file index Spark keeps for any scan.
        listing = target.select(_FILE).distinct().withColumn(_FILE_ID, xxhash64(_FILE))
        files = listing.join(
            delete_bitmap.groupBy(_FILE_ID).agg(count("*").alias("words")),
            _FILE_ID,
            "left",
        ).collect()
        if len({file[_FILE_ID] for file in files}) < len(files):
            raise RuntimeError(
                f"two file names in {self._folder.uri} have the same hash; compact the table"
            )
        affected_files = [file for file in files if file.words]
        if not affected_files:
            return commit.folders

        folders = {name: list(deleted) for name, deleted in commit.folders.items()}
        active_folders, rewritten = set(), {}
        for file in files:
            *_, version_folder, subfolder, file_name = file[_FILE].split("/")
            folder = (
                relative_path
                if (relative_path := f"{version_folder}/{subfolder}") in folders
                else commit.adopted
            )
            if file.words:
                folders[folder].append(
                    file[_FILE] if folder == commit.adopted else file_name
                )
            else:
                active_folders.add(folder)
        for batch in _batch_files_for_broadcast(affected_files):
            rows = target.filter(
                f"{_FILE} IN ({_to_sql_list([file[_FILE] for file in batch])})"
            )
            deletes = delete_bitmap.filter(
                f"{_FILE_ID} IN ({', '.join(str(file[_FILE_ID]) for file in batch)})"
            )
            retained = join_bit_set(rows, deletes, _ROW, "left_anti", [_FILE_ID]).drop(
                _FILE, _FILE_ID, _ROW
            )
            rewritten |= self._write(
                retained, f"v{version}/kept", (), "append" if rewritten else "error"
            )
        return {
            name: deleted for name, deleted in folders.items() if name in active_folders
        } | rewritten

    def _scan(self, commit: _Commit, numbered: bool = False) -> DataFrame:
        """Read the commit's rows with their write version, file path and, if ``numbered``, row index in that file."""
        row_index_exprs = [f"_metadata.row_index AS {_ROW}"] if numbered else []
        schema = StructType.fromJson(commit.schema).add(_VERSION, "integer")
        with configured(
            self.spark,
            {_LISTING_TASKS: str(self.spark.sparkContext.defaultParallelism)},
        ):
            scans = [
                self.spark.read.schema(schema)
                .parquet(*(map(self._folder.child, names) if is_managed else names))
                .filter(condition)
                .selectExpr(
                    *map(identifier, schema.names),
                    f"_metadata.file_path AS {_FILE}",
                    *row_index_exprs,
                )
                for is_managed, names, condition in _plan_scans(commit.folders)
            ]
        if scans:
            return union_all(scans)
        schema.add(_FILE, "string")
        return create_empty_df(
            self.spark, schema.add(_ROW, "long") if numbered else schema
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.withColumn(_VERSION, lit(version)) if self.key else df

    def _write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        mode: str = "error",
    ) -> Folders:
        self._folder.make_own(name.partition("/")[0])
        target = Folder(self.spark, self._folder.child(name))
        with configured(self.spark, _TIMES_WITH_STATISTICS):
            df.write.mode(mode).options(**TIGHTLY_PACKED).partitionBy(
                *partition_by
            ).parquet(target.uri)
        return {name: []} if _exclude_hidden(target.names()) else {}

    def _commit(self, commit: _Commit) -> None:
        self._folder.write_text(
            f"v{commit.version}/{_COMMIT_FILE}", json.dumps(asdict(commit))
        )
        if self._on_commit:
            self._on_commit(self)

    def _superseded(self, version: int | None) -> list[str]:
        commit, names = self._latest(version), []
        for old_version in (
            v for v in self._versions() if commit and v < commit.version
        ):
            paths = [
                f"v{old_version}/{name}"
                for name in ("rows", "kept")
                if self._folder.has(f"v{old_version}/{name}")
            ]
            if commit.folders.keys().isdisjoint(paths):
                names.append(f"v{old_version}")
                continue
            for path in paths:
                names += (
                    [f"{path}/{file}" for file in commit.folders[path]]
                    if path in commit.folders
                    else [path]
                )
        return names

    def _versions(self) -> list[int]:
        """Return all version numbers, newest first, including those of uncommitted writes."""
        names = _exclude_hidden(self._folder.names())
        if not all(map(_VERSION_FOLDER.fullmatch, names)):
            raise FileExistsError(
                f"{self._folder.uri} holds other files; adopt plain Parquet data into a new table"
            )
        return sorted(map(_parse_folder_version, names), reverse=True)

    def _new_version(self) -> int:
        return max(self._versions(), default=0) + 1

    def _latest(self, max_version: int | None = None) -> _Commit | None:
        for version in self._versions():
            commit_file = f"v{version}/{_COMMIT_FILE}"
            if (max_version is None or version <= max_version) and self._folder.has(
                commit_file
            ):
                return _Commit(**json.loads(self._folder.read_text(commit_file)))
        return None

    def _readable(self, version: int | None) -> _Commit:
        commit = self._latest(version)
        if commit is None and (version or self._empty_schema is None):
            raise FileNotFoundError(f"no such table or version at {self._folder.uri}")
        return commit or _Commit(0, 0, self._empty_schema.jsonValue(), {})


def _plan_scans(folders: Folders) -> list[tuple[bool, list[str], str]]:
    """Plan separate scans for adopted and managed folders, each with a predicate that excludes deleted files."""
    scans = []
    for is_managed, file_col in (
        (False, "_metadata.file_path"),
        (True, "_metadata.file_name"),
    ):
        names = [
            name for name in folders if bool(_parse_folder_version(name)) == is_managed
        ]
        deleted = [file for name in names for file in folders[name]]
        if names:
            scans.append(
                (
                    is_managed,
                    names,
                    (
                        f"{file_col} NOT IN ({_to_sql_list(deleted)})"
                        if deleted
                        else "true"
                    ),
                )
            )
    return scans


def _batch_files_for_broadcast(files: Sequence[Row]) -> Iterator[list[Row]]:
    """Group non-empty ``files`` into batches whose delete bitmaps, sized in ``words``, fit in one broadcast."""
    batch, word_count = [], 0
    for file in files:
        if batch and word_count + file.words > WORDS_AT_ONCE:
            yield batch
            batch, word_count = [], 0
        batch.append(file)
        word_count += file.words
    yield batch


def _parse_folder_version(folder: str) -> int:
    """Return the version that wrote ``folder``, or 0 for an adopted folder."""
    match = _VERSION_FOLDER.match(folder)
    return int(match[1]) if match else 0


def _to_sql_list(values: Sequence[str]) -> str:
    return ", ".join(map(quoted, values))


def _exclude_hidden(names: Sequence[str]) -> list[str]:
    return [name for name in names if not name.startswith((".", "_"))]
