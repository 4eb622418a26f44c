"""Load job: incrementally load lake files into the raw table, deduplicating by event ID."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from signalmill.operators.backlog import (
    file_outcomes,
    with_load_order,
    filter_unprocessed_files,
)
from signalmill.operators.incremental import lookup_events
from signalmill.operators.lines import (
    bad_lines,
    flatten_raw_events,
    deduplicate_lines,
    parse_files,
    filter_valid_lines,
)
from signalmill.operators.sieves import (
    prefilter_by_keys,
    sparse_left_join,
    split_by_keys,
)
from signalmill.scratch import TIGHTLY_PACKED, materialize, spool
from signalmill.session import run_concurrently
from signalmill.sources.lake import Lake, LakeScope
from signalmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum number of blocked orgs to log. The rejected_lines table covers all of them.
_STOPS_TO_LOG = 10


@dataclass(frozen=True)
class LoadBatch:
    """A batch of parsed and validated files.

    Attributes:
        parsed: The parsed lines. Files are read once, so changes after validation do not affect the load.
        outcomes: One row per file, with its status.
        loaded_files: Number of files accepted for loading.
        failed_files: Number of files with a bad line that blocks their org.
        bad_lines: Number of rejected lines.
    """

    parsed: DataFrame
    outcomes: DataFrame
    loaded_files: int
    failed_files: int
    bad_lines: int

    def loaded_paths(self) -> DataFrame:
        """Return the ``path`` of each file accepted for loading."""
        return self.outcomes.filter("status = 'loaded'").select("path")

    def stops(self) -> DataFrame:
        """Return the ``path``, ``line_no`` and ``reason`` of the first bad line for each blocked ``org``."""
        first_errors = (
            bad_lines(self.parsed)
            .groupBy("path")
            .agg(F.min(struct("line_no", "reason")).alias("bad"))
        )
        return (
            self.outcomes.filter("status = 'failed'")
            .join(first_errors, "path")
            .select("org", "path", "bad.*")
        )

    def raw_rows(self, loaded_at: datetime) -> DataFrame:
        """Return the deduplicated events from the accepted files, in the raw table's schema.

        Events with a unique ID bypass deduplication unless their file may be blocked, so most lines avoid a shuffle.
        """
        lines = filter_valid_lines(self.parsed).withColumn("id", col("event.id"))
        candidate_ids = lines.groupBy("id").count().filter("count > 1").select("id")
        blocked_files = self.outcomes.filter("status != 'loaded'")
        if self.failed_files:
            candidate_ids = candidate_ids.union(
                prefilter_by_keys(lines, blocked_files, ["path"]).select("id")
            )
        candidate_lines, unique_lines = split_by_keys(lines, candidate_ids, ["id"])
        if self.failed_files:
            candidate_lines = candidate_lines.join(
                blocked_files.hint("merge"), "path", "left_anti"
            )
        deduplicated = (
            deduplicate_lines(candidate_lines)
            .drop("copies")
            .unionByName(unique_lines.drop("id"))
        )
        return flatten_raw_events(deduplicated, loaded_at).drop("line_no")


def load_lake(
    lake: Lake,
    warehouse: Warehouse,
    loaded_at: datetime,
    stop_at_bad_file: bool = True,
    org: str | None = None,
) -> LoadBatch:
    """Upsert unprocessed files for one ``org`` (or all orgs) into ``raw_events`` and record them in ``file_ledger``.

    By default each file loads atomically, and a bad file blocks later files from the same org. With
    ``stop_at_bad_file=False``, only the bad lines are skipped. Both modes write bad lines to ``rejected_lines``.

    The ledger is written last. If the job fails before then, a retry reloads the files; the upsert is idempotent.
    """
    return _load_files(
        list_pending_files(lake, warehouse, LakeScope(org)),
        warehouse,
        loaded_at,
        stop_at_bad_file,
    )


def load_in_batches(
    lake: Lake,
    warehouse: Warehouse,
    loaded_at: datetime,
    files_per_step: int,
    stop_at_bad_file: bool = True,
    org: str | None = None,
) -> Iterator[LoadBatch]:
    """Load the backlog like :func:`load_lake`, in batches of up to ``files_per_step`` files per org.

    Each batch is yielded once committed and recorded, so a crash loses only the batch in progress. The lake
    is listed once. For duplicate events across batches, the later batch takes precedence regardless of path.
    """
    if files_per_step < 1:
        raise ValueError("a step needs at least one file")
    pending = materialize(
        with_load_order(
            filter_unprocessed_files(
                lake.listing(LakeScope(org)), warehouse.read("file_ledger")
            )
        )
    )
    for offset in count(0, files_per_step):
        files = pending.filter(
            col("load_order").between(offset + 1, offset + files_per_step)
        )
        if files.isEmpty():
            return
        load = _load_files(lake.fetch(files), warehouse, loaded_at, stop_at_bad_file)
        if load.failed_files:
            pending = materialize(
                pending.join(
                    load.outcomes.filter("status = 'failed'"), "org", "left_anti"
                )
            )
        yield load


def replay_window(
    lake: Lake,
    warehouse: Warehouse,
    first_hour: datetime,
    last_hour: datetime,
    loaded_at: datetime,
) -> DataFrame:
    """Reload all files in a range of landing hours, ignoring the ledger and skipping only bad lines.

    Returns each replayed event with its ``effect``: ``inserted``, ``changed`` or ``unchanged``.
    """
    existing = warehouse.read("raw_events")
    load = validate_files(
        lake.read(scope=LakeScope(hours=(first_hour, last_hour))),
        stop_at_bad_file=False,
    )
    events = materialize(load.raw_rows(loaded_at))
    commit_rows(load, events, warehouse)
    matched = lookup_events(existing, events).selectExpr(
        "event_id", "payload AS stored", "true AS is_known"
    )
    effect = "CASE WHEN stored = payload THEN 'unchanged' WHEN is_known THEN 'changed' ELSE 'inserted' END AS effect"
    return sparse_left_join(events, matched, ["event_id"]).selectExpr(
        "event_id", "ingested_file", "payload", effect
    )


def list_pending_files(
    lake: Lake, warehouse: Warehouse, scope: LakeScope = LakeScope()
) -> DataFrame:
    """Return the event files not yet recorded in the ledger. A missing ledger is treated as empty."""
    return lake.fetch(
        filter_unprocessed_files(lake.listing(scope), warehouse.read("file_ledger"))
    )


def validate_files(
    files: DataFrame,
    stop_at_bad_file: bool = True,
    persist: Callable[[DataFrame], DataFrame] = partial(spool, **TIGHTLY_PACKED),
) -> LoadBatch:
    """Parse every line of ``files``, materialize the result with ``persist``, and determine which files can load."""
    parsed = persist(parse_files(files))
    outcomes = materialize(file_outcomes(parsed, stop_at_bad_file))
    counts = outcomes.selectExpr(
        "count_if(status = 'loaded')",
        "count_if(status = 'failed')",
        "nvl(sum(bad_lines), 0)",
    )
    return LoadBatch(parsed, outcomes, *counts.first())


def ensure_raw_table(warehouse: Warehouse) -> None:
    """Create an empty raw table if it does not exist."""
    raw = warehouse.table("raw_events")
    if not raw.exists():
        raw.replace(raw.read())


def commit_rows(load: LoadBatch, events: DataFrame, warehouse: Warehouse) -> None:
    """Upsert ``events`` in one commit and store rejected lines. The raw table is created even if every file failed."""
    if not load.loaded_files + load.failed_files:
        return

    def upsert_events() -> None:
        if load.loaded_files:
            warehouse.table("raw_events").merge(events)
        else:
            ensure_raw_table(warehouse)

    run_concurrently(
        warehouse.spark, [upsert_events, lambda: _store_rejected_lines(load, warehouse)]
    )
    log.info("loaded %d files", load.loaded_files)
    if load.bad_lines:
        log.warning(
            "%d bad lines are in rejected_lines; %d orgs are stopped",
            load.bad_lines,
            load.failed_files,
        )


def record_files(paths: DataFrame, warehouse: Warehouse, updated_at: datetime) -> None:
    """Add files to the ledger. Call this only after their rows are committed."""
    warehouse.table("file_ledger").merge(
        paths.select("path", lit(updated_at).alias("updated_at"))
    )


def _load_files(
    files: DataFrame, warehouse: Warehouse, loaded_at: datetime, stop_at_bad_file: bool
) -> LoadBatch:
    load = validate_files(files, stop_at_bad_file)
    commit_rows(load, load.raw_rows(loaded_at), warehouse)
    if load.loaded_files:
        record_files(load.loaded_paths(), warehouse, loaded_at)
    if load.failed_files:
        for failure in load.stops().orderBy("org").take(_STOPS_TO_LOG):
            log.warning("org %s is stopped at %s, line %d: %s", *failure)
    return load


def _store_rejected_lines(load: LoadBatch, warehouse: Warehouse) -> None:
    """Sync ``rejected_lines`` with the current bad lines of this batch's files. Skip the write if nothing changed."""
    table = warehouse.table("rejected_lines")
    rejected = bad_lines(load.parsed)
    if table.exists():
        existing = table.read().join(load.outcomes, "path", "left_semi")
        resolved = existing.join(rejected, table.key, "left_anti").withColumn(
            "reason", lit(None).cast("string")
        )
        changes = materialize(
            rejected.subtract(existing).unionByName(resolved).hint("rebalance")
        )
        if not changes.isEmpty():
            table.merge(changes, delete_if=col("reason").isNull())
    elif load.bad_lines:
        table.merge(rejected.hint("rebalance"))
