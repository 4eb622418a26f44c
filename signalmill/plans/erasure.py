"""Erase users from the lake and the warehouse so that a replay or rebuild cannot restore their events."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from signalmill import schemas
from signalmill.frames import with_chained_columns
from signalmill.functions.casts import to_integer
from signalmill.functions.strict_json import parsing_steps
from signalmill.operators.lines import scan_ndjson
from signalmill.operators.sieves import prefilter_by_keys
from signalmill.operators.skew import look_up
from signalmill.plans.models import ENRICHED, RAW, SEED, STAGED, build_models
from signalmill.plans.refresh import refresh_fact
from signalmill.scratch import spool
from signalmill.session import run_concurrently
from signalmill.settings import Settings
from signalmill.sources.lake import FolderLake
from signalmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_QUARANTINE = "quarantined_raw_events"
_KEYED_BY_USER = ("live_users", "live_high_intent_users")


@dataclass(frozen=True)
class ErasureResult:
    """Items that need manual follow-up after an erasure.

    Attributes:
        unattributed_lines: ``path`` and ``line_no`` of lake lines that are not JSON objects and so have no user ID.
        leftovers: Unreferenced table files from earlier runs that may still contain erased rows. A job only
            deletes files it wrote, so these must be removed manually.
    """

    unattributed_lines: DataFrame
    leftovers: list[str]


def erase_users(
    users: DataFrame, lake: FolderLake, warehouse: Warehouse, settings: Settings
) -> ErasureResult:
    """Delete the events of every ``user_id`` in ``users`` and rebuild the marts without them.

    Only lake objects and table files containing those events are rewritten. The suppression list is unchanged.
    Every step is idempotent and reads persisted state, so an interrupted run can be retried safely.
    """
    users = spool(users.select("user_id").dropna().distinct())
    unattributed, _ = run_concurrently(
        warehouse.spark,
        [
            partial(_erase_from_lake, users, lake, warehouse),
            partial(_erase_from_tables, users, warehouse, settings),
        ],
    )
    stale_paths = [
        location
        for name in warehouse.table_names()
        for location in warehouse.table(name).expire()
    ]
    if stale_paths:
        log.warning(
            "the erasure is complete only once %d superseded files and folders are removed",
            len(stale_paths),
        )
    return ErasureResult(unattributed, stale_paths)


def _with_staged_user(df: DataFrame, text: str) -> DataFrame:
    """Parse the JSON column ``text`` and add an ``is_object`` flag and the actor ID as ``staged_user``."""
    parsed = with_chained_columns(df, parsing_steps(text, schemas.EVENT_ACTOR, "event"))
    user_struct = f"named_struct('is_object', event IS NOT NULL, 'staged_user', {to_integer('event.actor.id')})"
    return parsed.selectExpr(*df.columns, f"inline(array({user_struct}))")


def _erase_from_lake(
    users: DataFrame, lake: FolderLake, warehouse: Warehouse
) -> DataFrame:
    file_struct = "struct(path, bigint(octet_length(content)) AS size_bytes, sha2(content, 256) AS sha256) AS path"
    lines = _with_staged_user(
        scan_ndjson(lake.fetch(lake.objects()).selectExpr(file_struct, "content")),
        "line",
    )
    lines = spool(
        lines.selectExpr("path.*", "line_no", "is_object", "staged_user AS user_id")
    )
    to_erase = look_up(lines, users, "user_id", spread_by="path")
    lake.drop_lines(
        to_erase.groupBy("path", "size_bytes", "sha256").agg(
            collect_list("line_no").alias("line_nos")
        )
    )
    return warehouse.publish(
        "unattributed_lines", lines.filter("NOT is_object").select("path", "line_no")
    )


def _find_event_ids_to_erase(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Return the IDs of raw events whose payload actor or ``user_id`` column matches one of ``users``."""
    user_id_expr = f"explode(array_distinct(array(staged_user, {to_integer('user_id')}))) AS user_id"
    candidates = spool(
        prefilter_by_keys(
            _with_staged_user(raw, "payload").selectExpr("event_id", user_id_expr),
            users,
            ["user_id"],
        )
    )
    return spool(
        look_up(candidates, users, "user_id", spread_by="event_id").select("event_id")
    )


def _erase_from_tables(
    users: DataFrame, warehouse: Warehouse, settings: Settings
) -> None:
    event_ids = _find_event_ids_to_erase(warehouse.read(RAW), users)
    rejected = _with_staged_user(
        warehouse.read("rejected_lines"), "line"
    ).withColumnRenamed("staged_user", "user_id")
    keys = {
        STAGED: event_ids,
        ENRICHED: event_ids,
        "rejected_lines": rejected.join(users, "user_id", "left_semi"),
    }
    keys |= dict.fromkeys(_KEYED_BY_USER, users)
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.table(name).delete, df) for name, df in keys.items()],
    )
    # Delete from the raw table last, because a retry uses it to find the events still to be erased.
    warehouse.table(RAW).delete(event_ids)

    if warehouse.table(_QUARANTINE).exists():
        quarantined = warehouse.read(_QUARANTINE)
        warehouse.publish(
            _QUARANTINE,
            quarantined.join(
                _find_event_ids_to_erase(quarantined, users), "event_id", "left_anti"
            ),
        )
    if warehouse.table("live_engagement").exists():
        refresh_fact(warehouse, settings.weights)
    if warehouse.table(SEED).exists():
        build_models(warehouse.read(RAW), warehouse.read(SEED), warehouse, settings)
