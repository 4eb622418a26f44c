"""Compact the lake's many small files into a columnar archive."""

from pyspark.sql import DataFrame

from signalmill.functions.casts import to_utc_timestamp
from signalmill.functions.lake_paths import path_org
from signalmill.functions.utc import utc_date
from signalmill.operators.lines import deduplicate_lines, parse_files
from signalmill.sources.lake import Lake
from signalmill.sources.tables import Table


def compact_lake(lake: Lake, location: str) -> DataFrame:
    """Overwrite the archive with the original lines, deduplicated by event and partitioned by event date.

    The lake is not modified.
    """
    events = deduplicate_lines(parse_files(lake.read())).selectExpr(
        "event.id AS event_id",
        f"{path_org('path')} AS org",
        "path",
        "line",
        "copies",
        f"{utc_date(to_utc_timestamp('event.created_at'))} AS event_date",
    )
    archive = Table(events.sparkSession, location)
    archive.replace(events, partition_by=["event_date"])
    return archive.read()
