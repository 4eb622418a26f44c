"""Loader bookkeeping: pending file detection, per-file load status and audit counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from signalmill.frames import create_literal_df
from signalmill.functions.lake_paths import path_hour, path_org
from signalmill.operators.skew import join_totals, look_up, with_running_total
from signalmill.scratch import materialize


def filter_unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files whose path is not in the ledger. A recorded file is not reprocessed, even if rewritten."""
    # Force a sort-merge join: paths compress so well that Spark would underestimate a large ledger and broadcast it.
    return files.join(
        ledger.select("path").distinct().hint("merge"), "path", "left_anti"
    )


def with_load_order(files: DataFrame) -> DataFrame:
    """Add each file's ``org`` and its 1-based ``load_order`` within that org, ordered by path."""
    with_org = materialize(files.selectExpr("*", f"{path_org('path')} AS org"))
    return with_running_total(
        with_org, "load_order", lit(1), group=["org"], order=["path"]
    )


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return unprocessed files with a per-org ``load_order``, flagged ``is_late`` if a later path is recorded."""
    ordered = with_load_order(filter_unprocessed_files(listing, ledger))
    last_recorded = ledger.groupBy(expr(f"{path_org('path')} AS org")).agg(
        F.max("path").alias("last_recorded")
    )
    return look_up(
        ordered, last_recorded, "org", spread_by="path", how="left"
    ).selectExpr(
        "path",
        "org",
        f"{path_hour('path')} AS landed_hour",
        "size_bytes",
        "CAST(load_order AS INT)",
        "(last_recorded > path) IS TRUE AS is_late",
    )


def file_outcomes(parsed: DataFrame, stop_at_bad_file: bool = True) -> DataFrame:
    """Return each parsed file's ``path``, ``org``, counts of valid ``events`` and ``bad_lines``, and ``status``.

    Later files in an org may correct earlier ones, so by default the org's first file with a bad line
    is marked ``failed`` and its subsequent files are ``blocked``. All other files are ``loaded``.
    """
    files = parsed.groupBy("path").agg(
        count_if(expr("line IS NOT NULL AND reason IS NULL")).alias("events"),
        count("reason").alias("bad_lines"),
    )
    files = files.withColumn("org", expr(path_org("path")))
    if not stop_at_bad_file:
        return files.select(
            "path", "org", "events", "bad_lines", lit("loaded").alias("status")
        )
    files = materialize(files)
    first_failures = (
        files.filter("bad_lines > 0").groupBy("org").agg(F.min("path").alias("stop"))
    )
    status = "CASE WHEN path = stop THEN 'failed' WHEN path > stop THEN 'blocked' ELSE 'loaded' END AS status"
    return join_totals(files, first_failures, "org", "left").selectExpr(
        "path", "org", "events", "bad_lines", status
    )


def load_audit(listing: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count total, new, loaded, failed and blocked files, plus events read, at file, org and run level."""
    levels_expr = f"stack(3, 'file', path, 'org', {path_org('path')}, 'run', 'all') AS (level, name)"
    files = (
        listing.select("path")
        .join(outcomes, "path", "left")
        .selectExpr(levels_expr, "path", "status", "events")
    )
    run_placeholder = create_literal_df(
        listing.sparkSession, [("run", "all")], "level string, name string"
    )
    status = col("status")
    return (
        files.unionByName(run_placeholder, allowMissingColumns=True)
        .groupBy("level", "name")
        .agg(
            count("path").alias("total_files"),
            count(status).alias("new_files"),
            *(
                count_if(status == value).alias(f"{value}_files")
                for value in ("loaded", "failed", "blocked")
            ),
            F.sum(when(status == "loaded", col("events")).otherwise(0)).alias(
                "events_read"
            ),
        )
    )
