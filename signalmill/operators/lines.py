"""Parse, validate and deduplicate NDJSON lines for the raw table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from signalmill import schemas
from signalmill.frames import with_chained_columns
from signalmill.functions.strict_json import is_json, parsing_steps

# Literal replacements and a single-character split are several times faster than a line-ending regex.
_STRIPPED_LINES = r"""transform(
    split(replace(replace(content, '\r\n', '\n'), '\r', '\n'), '\n'), text -> btrim(text, ' \t'))"""

# The number of non-blank lines in a file's ``content``.
LINE_COUNT = f"bigint(size(array_remove({_STRIPPED_LINES}, '')))"


def _explode_lines(files: DataFrame) -> DataFrame:
    return (
        files.selectExpr("path", "content", "is_valid_utf8(content) AS is_utf8")
        .selectExpr("path", "is_utf8", f"posexplode({_STRIPPED_LINES}) AS (pos, line)")
        .selectExpr("path", "pos + 1 AS line_no", "nullif(line, '') AS line", "is_utf8")
    )


def scan_ndjson(files: DataFrame) -> DataFrame:
    """Return ``path``, ``line_no`` and trimmed ``line`` for each non-blank line. Numbering includes blank lines."""
    return _explode_lines(files).dropna(subset="line").drop("is_utf8")


def parse_files(files: DataFrame) -> DataFrame:
    """Return the lines of :func:`scan_ndjson` with their parsed ``event`` or a rejection ``reason``.

    A blank first line is kept as a null ``line`` so that empty files still appear in the output.
    """
    reason_expr = f"""CASE
        WHEN line IS NULL THEN NULL
        WHEN NOT is_utf8 AND contains(line, '\N{REPLACEMENT CHARACTER}') THEN 'malformed'
        WHEN event.id IS NOT NULL THEN NULL
        WHEN event IS NOT NULL THEN 'missing_id'
        WHEN {is_json("line")} THEN 'not_object'
        ELSE 'malformed' END"""
    lines = _explode_lines(files).filter("line IS NOT NULL OR line_no = 1")
    # The generator blocks predicate pushdown, so filtering on the reason does not parse the JSON again.
    result_expr = (
        f"inline(array(named_struct('event', event, 'reason', {reason_expr})))"
    )
    parsed = with_chained_columns(lines, parsing_steps("line", schemas.EVENT, "event"))
    return parsed.selectExpr("path", "line_no", "line", result_expr)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that are JSON objects with an id."""
    return parsed.filter("line IS NOT NULL AND reason IS NULL")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected as ``malformed``, ``not_object`` or ``missing_id``."""
    return parsed.dropna(subset="reason").select(*schemas.REJECTED_LINES.names)


def flatten_raw_events(parsed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Flatten valid lines into the raw table's nine columns plus ``line_no``, without cleaning the values."""
    flattened = filter_valid_lines(parsed).selectExpr(
        "event.id AS event_id",
        "event.created_at AS event_ts",
        "event.actor.id AS user_id",
        "event.actor.login AS user_login",
        "event.repo.name AS repo_source",
        "event.type AS event_type",
        "line AS payload",
        "path AS ingested_file",
        "line_no",
    )
    return flattened.withColumn("loaded_at", lit(loaded_at)).select(
        *schemas.RAW_EVENTS.names, "line_no"
    )


def latest_line_agg(*extra_cols: str) -> Column:
    """Build an aggregate that selects an event's latest line, ordered by path and then line number."""
    return F.max(struct("path", "line_no", *extra_cols))


def deduplicate_lines(parsed: DataFrame) -> DataFrame:
    """Return the latest valid line for each event id, with its occurrence count in ``copies``.

    Uses an aggregation instead of a window so that each task shuffles only one row for a heavily duplicated id.
    """
    return (
        filter_valid_lines(parsed)
        .groupBy("event.id")
        .agg(
            latest_line_agg("line", "event", "reason").alias("winner"),
            count("*").alias("copies"),
        )
        .select("winner.*", "copies")
    )
