"""Parse raw JSON into typed events and score them. Both steps work row by row, in batch and streaming queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from signalmill import schemas
from signalmill.frames import with_chained_columns
from signalmill.functions.casts import (
    normalise_event_type,
    to_utc_timestamp,
    to_integer,
    normalise_name,
)
from signalmill.functions.scoring import action_weight, is_meaningful_action
from signalmill.functions.strict_json import parsing_steps
from signalmill.functions.syntax import identifier
from signalmill.functions.utc import utc_date
from signalmill.settings import ACTION_WEIGHTS

STAGED_FIELDS = "_staged"


def staged_fields_expr(event: str) -> str:
    """Build the SQL struct of a parsed event's six cleaned fields. Invalid values become null."""
    return f"""named_struct(
        'event_ts', {to_utc_timestamp(f"{event}.created_at")},
        'user_id', {to_integer(f"{event}.actor.id")},
        'user_login', {normalise_name(f"{event}.actor.login")},
        'repo_id', {to_integer(f"{event}.repo.id")},
        'repo_source', {normalise_name(f"{event}.repo.name")},
        'event_type', {normalise_event_type(f"{event}.type")})"""


def _staging_columns(fields_expr: str) -> list[str]:
    return ["event_id", fields_expr, "payload", "ingested_file", "loaded_at"]


# The staging layer adds these helper columns to the raw table and then selects the staged columns. Ids and
# timestamps use strict casts, which give the same result regardless of how a number is formatted.
STAGING_STEPS = parsing_steps(
    "payload",
    schemas.EVENT_BODY,
    "event",
    verbatim=["type", "actor.login", "repo.name"],
)

# The generator blocks predicate pushdown, so a filter on a staged field cannot parse the payload again.
STAGING_COLUMNS = _staging_columns(f"inline(array({staged_fields_expr('event')}))")


def enrichment_columns(weights: Mapping[str, int]) -> list[str]:
    """Return the select expressions that derive the enriched layer from the staging layer."""
    return [
        "event_id",
        "event_ts",
        f"{utc_date('event_ts')} AS event_date",
        "user_id",
        "user_login",
        "repo_id",
        "repo_source",
        "event_type",
        "payload",
        "loaded_at",
        f"{is_meaningful_action('event_type', weights)} AS is_meaningful_action",
        f"{action_weight('event_type', weights)} AS action_weight",
    ]


def stage_events(raw: DataFrame, *carried: str) -> DataFrame:
    """Parse the timestamp, user, repository and event type from each payload. No rows are dropped.

    The raw table's own copies of these fields are ignored, since only the payload is stored in full.
    ``carried`` lists additional columns of ``raw`` to pass through. Rows that come from
    :func:`with_staged_fields` are not parsed again.
    """
    if STAGED_FIELDS in raw.columns:
        return raw.selectExpr(*_staging_columns(f"{STAGED_FIELDS}.*"), *carried)
    return with_chained_columns(raw, STAGING_STEPS).selectExpr(
        *STAGING_COLUMNS, *carried
    )


def with_staged_fields(raw: DataFrame) -> DataFrame:
    """Add a ``STAGED_FIELDS`` struct with each payload's six cleaned fields, leaving the raw columns unchanged."""
    fields_expr = f"explode(array({staged_fields_expr('event')})) AS {STAGED_FIELDS}"
    return with_chained_columns(raw, STAGING_STEPS).selectExpr(
        *map(identifier, raw.columns), fields_expr
    )


def enrich_events(
    staged: DataFrame, weights: Mapping[str, int] = ACTION_WEIGHTS
) -> DataFrame:
    """Add the UTC date, meaningful-action flag and action weight to each staged event."""
    return staged.selectExpr(*enrichment_columns(weights))
