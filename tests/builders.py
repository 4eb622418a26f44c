"""Test data builders. All users, repositories and events are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalmill import schemas
from signalmill.operators.staging import enrich_events, stage_events

_DATASET_SCHEMAS = {
    "feed_pages": schemas.FEED_PAGES,
    "ingest_checkpoints": schemas.INGEST_CHECKPOINTS[:3],
    "lake_files": schemas.LAKE_FILES,
    "file_ledger": schemas.FILE_LEDGER,
    "raw_events": schemas.RAW_EVENTS,
    "suppressed_users": schemas.SUPPRESSED_USERS,
    "campaign_sends": schemas.CAMPAIGN_SENDS,
    "followup_events": schemas.RAW_EVENTS,
}


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a naive datetime, to match timestamps in collected results."""
    return datetime.fromisoformat(text)


def event(
    event_id: object,
    user: object = 1,
    repo: object = 10,
    kind: object = "PushEvent",
    at: object = "2025-03-30T10:00:00Z",
    login: object = "ann",
    name: object = "acme/api",
) -> str:
    """Build an event as a single-line JSON string."""
    fields = {
        "actor": {"id": user, "login": login},
        "repo": {"id": repo, "name": name},
        "created_at": at,
    }
    return json.dumps(
        {"id": str(event_id), "type": kind, **fields},
        separators=(",", ":"),
        ensure_ascii=False,
    )


def lake_path(org: str, name: str, hour: str = "2025-03-20T10") -> str:
    """Return the partitioned lake path of a batch file."""
    return f"source=github/org={org}/{utc(hour):year=%Y/month=%m/day=%d/hour=%H}/{name}.ndjson"


def make_raw_row(
    event_id: object,
    payload: str | None,
    loaded_at: str = "2025-03-31T02:00",
    path: str | None = None,
) -> tuple:
    """Build a raw event row. The five denormalized columns hold placeholders because no model may read them."""
    return (str(event_id), *["unused"] * 5, payload, path, utc(loaded_at))


def make_page(
    org: str,
    poll_id: int,
    page_no: int,
    body: object,
    status: int = 200,
    at: str = "2025-03-30T10:10",
) -> tuple:
    """Build a feed page row. If ``body`` is a list of ids, it is expanded to a JSON array of events."""
    body_text = f"[{','.join(map(event, body))}]" if isinstance(body, list) else body
    return org, poll_id, page_no, utc(at), status, body_text


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(rows, struct), struct)


def make_raw_df(
    spark: SparkSession, payloads: Iterable[str], loaded_at: str = "2025-03-31T02:00"
) -> DataFrame:
    """Create a raw events DataFrame from JSON payloads."""
    rows = [
        make_raw_row(
            json.loads(payload)["id"], payload, loaded_at, lake_path("acme", "a")
        )
        for payload in payloads
    ]
    return make_df(spark, rows, schemas.RAW_EVENTS)


def make_enriched_df(spark: SparkSession, payloads: Iterable[str]) -> DataFrame:
    """Create a DataFrame of staged and enriched events from JSON payloads."""
    return enrich_events(stage_events(make_raw_df(spark, payloads)))


def suppression_list(spark: SparkSession, *user_ids: int | None) -> DataFrame:
    """Create a suppression list that marks the given users as automation."""
    return make_df(
        spark,
        [(user_id, "bot", "automation") for user_id in user_ids],
        schemas.SUPPRESSED_USERS,
    )


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task fails with the message "lost"."""
    error_expr = "raise_error(concat('lost', id))"
    return df.union(
        df.sparkSession.range(1).selectExpr(
            *(f"CAST({error_expr} AS {dtype})" for _, dtype in df.dtypes)
        )
    )


def write_lake_files(root: Path, files: Mapping[str, str | Sequence[str]]) -> None:
    """Write lake files directly to disk. Each file's content is a string or a list of lines."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            (content if isinstance(content, str) else "\n".join(content)).encode()
        )


def read_files_recursively(root: Path) -> dict[str, bytes]:
    """Return the contents of every file under ``root``, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a dataset as Parquet and return its directory. Omitted tables are written empty."""
    for name, schema in _DATASET_SCHEMAS.items():
        pq.write_table(
            _arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
