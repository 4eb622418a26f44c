"""Audits that reconcile the lake with the raw table and report duplicate event deliveries.

Lines are compared by SHA-256 hash to avoid shuffling event JSON.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, max_by

from signalmill.operators.incremental import prune_by_event_ids
from signalmill.operators.lines import latest_line_agg, filter_valid_lines
from signalmill.operators.skew import look_up
from signalmill.operators.staging import staged_fields_expr
from signalmill.scratch import spool


def _digest(text_expr: str) -> str:
    return f"unhex(sha2({text_expr}, 256))"


def reconcile_lake_with_raw(
    parsed: DataFrame, ledger: DataFrame, raw: DataFrame
) -> DataFrame:
    """Count each lake file's ids that are missing or stale in the raw table, and assign a ``verdict``.

    Files in the ledger are ``ok`` or ``drifted``; drift usually means a rewrite after loading. Other files
    are ``unrecorded`` if the raw table has rows from them, and ``pending`` otherwise.
    """
    lake_hashes = spool(
        parsed.groupBy(
            "path", expr("if(reason IS NULL, event.id, NULL) AS event_id")
        ).agg(max_by(expr(_digest("line")), "line_no").alias("lake_text"))
    )
    raw_hashes = prune_by_event_ids(
        raw, lake_hashes.select("event_id").distinct()
    ).selectExpr(
        "event_id",
        "ingested_file",
        f"{_digest('payload')} AS raw_text",
        "true AS is_loaded",
    )
    counts = (
        lake_hashes.join(raw_hashes, "event_id", "left")
        .groupBy("path")
        .agg(
            count("event_id").alias("event_ids"),
            expr("count_if(event_id IS NOT NULL AND is_loaded IS NULL) AS missing_ids"),
            expr(
                "count_if(ingested_file = path AND raw_text IS DISTINCT FROM lake_text) AS stale_ids"
            ),
        )
    )
    ledger_paths = ledger.selectExpr("path", "true AS is_recorded").distinct()
    ingested_paths = raw.selectExpr(
        "ingested_file AS path", "true AS has_rows"
    ).distinct()
    verdict_expr = """CASE
        WHEN is_recorded THEN if(missing_ids + stale_ids > 0, 'drifted', 'ok')
        ELSE if(has_rows, 'unrecorded', 'pending') END AS verdict"""
    return (
        counts.join(ledger_paths, "path", "left")
        .join(ingested_paths, "path", "left")
        .selectExpr(
            "path",
            "is_recorded IS TRUE AS in_ledger",
            "event_ids",
            "missing_ids",
            "stale_ids",
            verdict_expr,
        )
    )


def redelivered_events(parsed: DataFrame) -> DataFrame:
    """Report duplicate event ids with their raw and staged version counts and the line deduplication keeps."""
    version_exprs = [
        f"{_digest('line')} AS text",
        f"{staged_fields_expr('event')} AS model",
    ]
    deliveries = spool(
        filter_valid_lines(parsed).selectExpr(
            "event.id AS event_id", "path", "line_no", *version_exprs
        )
    )
    # Three distinct counts expand the input fourfold, so first drop the many ids that occur only once.
    duplicate_ids = deliveries.groupBy("event_id").count().filter("count > 1")
    count_cols = ["copies", "files", "text_versions", "model_versions"]
    return (
        look_up(
            deliveries, duplicate_ids, "event_id", spread_by="path", how="left_semi"
        )
        .groupBy("event_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("path").alias("files"),
            count_distinct("text").alias("text_versions"),
            count_distinct("model").alias("model_versions"),
            latest_line_agg().alias("winner"),
        )
        .selectExpr(
            "event_id",
            *count_cols,
            "winner.path AS winning_path",
            "winner.line_no AS winning_line",
        )
    )
