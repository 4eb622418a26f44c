"""Helpers for incremental models: lookback filtering, key-based merging and schema evolution."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.types import StructType

from signalmill.operators.sieves import prefilter_by_keys
from signalmill.scratch import materialize

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The cutoff for an empty target: earlier than any load.
_BEGINNING = datetime(1900, 1, 1, tzinfo=UTC)


def _collect_timestamp(df: DataFrame, aggregate: Column) -> datetime | None:
    """Collect a timestamp aggregate in UTC, using epoch microseconds to avoid conversion to driver-local time."""
    microseconds = df.agg(unix_micros(aggregate)).first()[0]
    return (
        None if microseconds is None else _EPOCH + timedelta(microseconds=microseconds)
    )


def lookback_cutoff(target: DataFrame, days: int) -> datetime:
    """Return the target's latest load time minus a lookback of ``days``."""
    max_loaded_at = _collect_timestamp(target, F.max("loaded_at"))
    return _BEGINNING if max_loaded_at is None else max_loaded_at - timedelta(days=days)


def filter_since_cutoff(source: DataFrame, cutoff: datetime) -> DataFrame:
    """Return source rows loaded at or after the cutoff.

    Filtering on load time includes late-arriving events of any age. The cutoff is a literal, so
    predicate pushdown can skip files from earlier loads.
    """
    return source.filter(col("loaded_at") >= lit(cutoff))


def null_safe_join_condition(
    left_alias: str, right_alias: str, key: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on the join key of two aliased DataFrames."""
    return expr(
        " AND ".join(
            f"{left_alias}.`{column}` <=> {right_alias}.`{column}`" for column in key
        )
    )


def anti_join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``left`` rows with no null-safe key match in ``right``, i.e. those an upsert would leave unchanged."""
    return left.alias("rows").join(
        right.alias("others"),
        null_safe_join_condition("rows", "others", key),
        "left_anti",
    )


def prune_by_event_ids(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prune an event table to all rows whose ``event_id`` is in ``wanted``, plus a few false positives.

    Scans two narrow columns to find the earliest matching load, skips earlier loads, and prefilters the
    rest by a hash of the id. This avoids shuffling the wide columns for most of the table.
    """
    event_ids = wanted.select("event_id").hint("merge")
    candidates = prefilter_by_keys(
        table.select("event_id", "loaded_at"), wanted, ["event_id"]
    )
    matches = materialize(candidates.join(event_ids, "event_id", "left_semi"))
    min_loaded_at = _collect_timestamp(matches, F.min("loaded_at"))
    if min_loaded_at is None:
        return table.limit(0)
    return prefilter_by_keys(
        filter_since_cutoff(table, min_loaded_at), matches, ["event_id"]
    )


def lookup_events(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return event rows whose ``event_id`` is in ``wanted``. Note that ``wanted`` is evaluated more than once."""
    return prune_by_event_ids(table, wanted).join(
        wanted.select("event_id").hint("merge"), "event_id", "left_semi"
    )


@dataclass(frozen=True)
class ColumnChanges:
    """Schema differences between a model and its stored table. Falsy if there are none."""

    added: tuple[str, ...]
    dropped: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped or self.retyped)


def diff_schemas(stored: StructType, wanted: StructType) -> ColumnChanges:
    """Compare two schemas by column name and type, ignoring column order and nullability."""
    old_types = {field.name: field.dataType.simpleString() for field in stored}
    new_types = {field.name: field.dataType.simpleString() for field in wanted}
    return ColumnChanges(
        added=tuple(name for name in new_types if name not in old_types),
        dropped=tuple(name for name in old_types if name not in new_types),
        retyped=tuple(
            name
            for name in new_types
            if name in old_types and old_types[name] != new_types[name]
        ),
    )


def sync_columns(df: DataFrame, wanted: StructType) -> DataFrame:
    """Conform stored rows to the ``wanted`` schema. New columns are set to null, not backfilled."""
    added = diff_schemas(df.schema, wanted).added
    columns = {name: lit(None) if name in added else col(name) for name in wanted.names}
    return df.select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in wanted
        )
    )
