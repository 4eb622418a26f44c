"""Explicit schemas for the event JSON and the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The event JSON fields that the pipeline uses. Ids are read as strings and cast in staging.
EVENT = _struct(
    id=_TEXT,
    type=_TEXT,
    created_at=_TEXT,
    actor=_struct(id=_TEXT, login=_TEXT),
    repo=_struct(id=_TEXT, name=_TEXT),
)

# Subsets of EVENT, so that jobs can skip parsing fields they don't need.
EVENT_BODY = EVENT[1:]
EVENT_HEAD = _struct(id=_TEXT, type=_TEXT, created_at=_TEXT)
EVENT_ID = _struct(id=_TEXT)
EVENT_ACTOR = _struct(id=_TEXT, actor=_struct(id=_TEXT))
EVENT_TYPE = _struct(type=_TEXT)

FEED_PAGES = _struct(
    org=_TEXT,
    poll_id=_LONG,
    page_no=_INT,
    fetched_at=_INSTANT,
    http_status=_INT,
    body=_TEXT,
)

# last_poll_id is null in externally created checkpoints, in which case every captured poll is processed.
INGEST_CHECKPOINTS = _struct(
    org=_TEXT, last_processed_id=_TEXT, last_run=_INSTANT, last_poll_id=_LONG
)

LAKE_FILES = _struct(path=_TEXT, modified_at=_INSTANT, content=_TEXT)

LAKE_LISTING = _struct(path=_TEXT, size_bytes=_LONG)

FILE_LEDGER = _struct(path=_TEXT, updated_at=_INSTANT)

REJECTED_LINES = _struct(path=_TEXT, line_no=_INT, reason=_TEXT, line=_TEXT)

RAW_EVENTS = _struct(
    event_id=_TEXT,
    event_ts=_TEXT,
    user_id=_TEXT,
    user_login=_TEXT,
    repo_source=_TEXT,
    event_type=_TEXT,
    payload=_TEXT,
    ingested_file=_TEXT,
    loaded_at=_INSTANT,
)

SUPPRESSED_USERS = _struct(user_id=_LONG, user_login=_TEXT, reason=_TEXT)

CAMPAIGN_SENDS = _struct(campaign=_TEXT, user_id=_LONG, arm=_TEXT, sent_at=_INSTANT)

AUDIENCE_MEMBERS = _struct(audience=_TEXT, user_id=_LONG, user_login=_TEXT)
