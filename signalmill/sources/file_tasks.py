"""Executor-side tasks that list, read and write lake files.

Spark's file sources are unsuitable for the lake: they skip empty files and certain file names, cannot take
input paths from a DataFrame, and generate their own output file names. These ``mapInArrow`` functions
avoid those limitations. All paths are relative to the lake root.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs

_ENTRIES = pa.schema([("path", pa.string()), ("size_bytes", pa.int64())])
_FILES = pa.schema([("path", pa.string()), ("content", pa.binary())])
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 * 1024 * 1024
_READS_AT_ONCE = 8

# Object keys may contain the segments "", "." and "..", but file paths cannot. These are escaped with a
# leading percent sign, as is any name that already looks escaped. This prevents path traversal out of the lake.
_NEEDS_ESCAPE = re.compile(r"%*\.{0,2}")

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class StorageConfig:
    """A lake's fully qualified ``root`` URI and the Hadoop ``settings`` Spark would use to access it."""

    root: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the root path within it."""
        uri = urlsplit(self.root)
        if uri.scheme == "file":
            return fs.LocalFileSystem(), "/" + self.root.partition(":")[2].lstrip("/")
        if uri.scheme in ("s3", "s3a"):
            return fs.S3FileSystem(**self.s3_options()), uri.netloc + uri.path
        if uri.scheme in ("hdfs", "viewfs"):
            host = f"{uri.scheme}://{uri.netloc}"
            return (
                fs.HadoopFileSystem(host, 0, extra_conf=dict(self.settings)),
                uri.path,
            )
        return fs.FileSystem.from_uri(self.root)

    def s3_options(self) -> dict[str, object]:
        """Map the ``fs.s3a`` endpoint, credentials and region to Arrow options. Per-bucket settings take precedence."""

        def get_setting(name: str, default: str | None = None) -> str | None:
            bucket_override = self.settings.get(
                f"fs.s3a.bucket.{urlsplit(self.root).netloc}.{name}"
            )
            return bucket_override or self.settings.get(f"fs.s3a.{name}") or default

        options = {
            "endpoint_override": get_setting("endpoint"),
            "region": get_setting("endpoint.region"),
            "access_key": get_setting("access.key"),
            "secret_key": get_setting("secret.key"),
            "session_token": get_setting("session.token"),
            "scheme": (
                "https"
                if get_setting("connection.ssl.enabled", "true").lower() == "true"
                else "http"
            ),
            "force_virtual_addressing": get_setting(
                "path.style.access", "false"
            ).lower()
            != "true",
        }
        return {name: value for name, value in options.items() if value is not None}


class _StorageClient:
    """A per-task connection to the lake's storage."""

    def __init__(self, store: StorageConfig) -> None:
        self._storage, self._base = store.connect()

    def children(self, folder: str | None) -> Iterator[dict]:
        for info in self._storage.get_file_info(
            fs.FileSelector(self._stored(folder), allow_not_found=True)
        ):
            name = (
                info.base_name[1:]
                if _NEEDS_ESCAPE.fullmatch(info.base_name)
                else info.base_name
            )
            yield {
                "path": name if folder is None else f"{folder}/{name}",
                "size_bytes": info.size,
            }

    def read(self, path: str) -> bytes | None:
        try:
            with self._storage.open_input_stream(
                self._stored(path), compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def write(self, path: str, pieces: Iterable[bytes]) -> None:
        folder = posixpath.dirname(self._stored(path))
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        self._storage.create_dir(folder)
        with self._storage.open_output_stream(temp_path, compression=None) as stream:
            for chunk in pieces:
                stream.write(chunk)
        self._storage.move(temp_path, self._stored(path))

    def _stored(self, path: str | None) -> str:
        parts = [] if path is None else path.split("/")
        return "/".join(
            [
                self._base,
                *(
                    f"%{part}" if _NEEDS_ESCAPE.fullmatch(part) else part
                    for part in parts
                ),
            ]
        )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_chunks(rows: Iterator[dict], size: int) -> Iterator[list[dict]]:
    while chunk := list(islice(rows, size)):
        yield chunk


def descend(
    store: StorageConfig,
    levels: float,
    is_wanted: Callable[[str], bool],
    entries: Batches,
) -> Batches:
    """Recursively expand folder entries up to ``levels`` deep, pruning subfolders that fail ``is_wanted``.

    Folder entries have a null size, and the root entry also has a null path.
    """
    client = _StorageClient(store)

    def walk(entry: dict, remaining_depth: float) -> Iterator[dict]:
        if entry["size_bytes"] is not None or remaining_depth == 0:
            yield entry
            return
        for child in client.children(entry["path"]):
            if child["size_bytes"] is not None or is_wanted(child["path"]):
                yield from walk(child, remaining_depth - 1)

    results = (
        result for entry in _iter_rows(entries) for result in walk(entry, levels)
    )
    for chunk in _iter_chunks(results, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRIES)


def read_files(store: StorageConfig, skip_missing: bool, paths: Batches) -> Batches:
    """Yield file contents in batches of bounded size. Files are read concurrently to hide I/O latency."""
    client = _StorageClient(store)
    buffer, buffered_bytes = [], 0
    with ThreadPoolExecutor(_READS_AT_ONCE) as pool:
        for rows in _iter_chunks(_iter_rows(paths), _READS_AT_ONCE):
            chunk_paths = [row["path"] for row in rows]
            for path, content in zip(
                chunk_paths, pool.map(client.read, chunk_paths), strict=True
            ):
                if content is not None:
                    buffer.append({"path": path, "content": content})
                    buffered_bytes += len(content)
                elif not skip_missing:
                    raise FileNotFoundError(f"{store.root} no longer holds {path}")
            if buffered_bytes >= _BYTES_PER_BATCH or len(buffer) >= _ENTRIES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, _FILES)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _FILES)


def write_files(store: StorageConfig, pieces: Batches) -> Batches:
    """Write consecutive chunks with the same path to a single file.

    Each file is written to a temporary path and renamed when complete, so readers never see a partial
    file. A retried or speculative task only overwrites a file with identical bytes.
    """
    client = _StorageClient(store)
    for path, file_chunks in groupby(_iter_rows(pieces), itemgetter("path")):
        client.write(path, map(itemgetter("content"), file_chunks))
    yield from ()


def drop_lines(store: StorageConfig, edits: Batches) -> Batches:
    """Remove ``line_nos`` from each ``path``, provided the file's checksum still matches ``sha256``.

    The check makes retries idempotent: files rewritten by an earlier attempt are skipped.
    """
    client = _StorageClient(store)
    for edit in _iter_rows(edits):
        content, line_nos_to_drop = client.read(edit["path"]), set(edit["line_nos"])
        if (
            content is not None
            and hashlib.sha256(content).hexdigest() == edit["sha256"]
        ):
            lines = enumerate(content.splitlines(keepends=True), start=1)
            client.write(
                edit["path"],
                (line for line_no, line in lines if line_no not in line_nos_to_drop),
            )
    yield from ()
