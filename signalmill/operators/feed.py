"""Extract events from captured feed pages and determine which ones each poll accepts.

A poll is one pass over an org's few available feed pages, newest events first. It accepts events until
it reaches an id at or below the org's watermark, and its first id becomes the new watermark.
Windows are partitioned by poll; no step groups all of an org's pages or events.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    min_by,
    when,
)
from pyspark.sql.types import StructType

from signalmill import schemas
from signalmill.functions.casts import (
    normalise_event_type,
    to_utc_timestamp,
    to_integer,
)
from signalmill.functions.lake_paths import batch_name, batch_path
from signalmill.functions.strict_json import array_elements, parse_objects
from signalmill.operators.marks import compute_prior_watermarks
from signalmill.operators.skew import look_up
from signalmill.scratch import materialize

POLL_KEY = ["org", "poll_id"]
PAGE_KEY = [*POLL_KEY, "page_no"]

MANIFEST_COLUMNS = [
    *POLL_KEY,
    "polled_at",
    "mark_before",
    "outcome",
    "event_count",
    "latest_id",
    "oldest_id",
    "batch_name",
    "possible_gap",
]


def _if_http_ok(value_expr: str) -> str:
    return f"if(http_status = 200, {value_expr}, NULL)"


def _count_until(ids: str, condition: str) -> str:
    """Build a SQL expression counting the elements of ``ids`` before the first ``id`` matching ``condition``."""
    return f"CAST(array_position(array_append(transform({ids}, id -> {condition}), true), true) - 1 AS INT)"


def _preceding_pages_window() -> WindowSpec:
    return (
        Window.partitionBy(*POLL_KEY)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _truncate_polls(pages: DataFrame, stop_condition: Column) -> DataFrame:
    """Keep each poll's pages up to and including the first that matches ``stop_condition``."""
    with_stop_count = pages.withColumn(
        "_endings", count_if(stop_condition).over(_preceding_pages_window())
    )
    return with_stop_count.filter("_endings = 0").drop("_endings")


def _explode_page_elements(
    pages: DataFrame, schema: StructType, array_expr: str
) -> DataFrame:
    """Explode ``array_expr`` into ``element`` rows with positions, stopping at a poll's first page without events.

    The expression can reference the page's ``body`` or ``parsed``, its events parsed with ``schema``.
    """
    event_count = coalesce(array_size("parsed"), lit(0))
    pages_with_offsets = (
        pages.selectExpr(
            *PAGE_KEY, "body", f"{_if_http_ok(parse_objects('body', schema))} AS parsed"
        )
        .select(
            *PAGE_KEY,
            event_count.alias("events"),
            when(event_count > 0, expr(array_expr)).alias("elements"),
        )
        .dropDuplicates(PAGE_KEY)
        .withColumn("events_before", F.sum("events").over(_preceding_pages_window()))
    )
    return (
        _truncate_polls(pages_with_offsets, col("events") == 0)
        .selectExpr(
            *PAGE_KEY, "events_before", "posexplode(elements) AS (pos, element)"
        )
        .selectExpr(
            *PAGE_KEY,
            "pos",
            "CAST(nvl(events_before, 0) + pos + 1 AS INT) AS delivery_no",
            "element",
        )
    )


def explode_event_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page element, numbered in delivery order, up to a poll's first failed or empty page."""
    array_expr = f"zip_with(parsed, {array_elements('body')}, (event, json) -> struct(event AS event, json AS json))"
    return _explode_page_elements(pages, schemas.EVENT_HEAD, array_expr).selectExpr(
        *PAGE_KEY,
        "pos",
        "delivery_no",
        "element.event.id AS event_id",
        "element.event.type AS event_type",
        "element.event.created_at",
        "element.json AS event_json",
    )


def extract_feed_events(pages: DataFrame) -> DataFrame:
    """Extract events with an id and timestamp from all valid pages, without deduplicating. Supports streaming."""
    return (
        pages.selectExpr(
            "org", f"inline({_if_http_ok(parse_objects('body', schemas.EVENT_HEAD))})"
        )
        .selectExpr(
            "org",
            "id AS event_id",
            f"{to_utc_timestamp('created_at')} AS event_ts",
            f"{normalise_event_type('type')} AS event_type",
        )
        .dropna(subset=["event_id", "event_ts"])
    )


def _page_ids(pages: DataFrame) -> DataFrame:
    """Extract event ids from the pages each poll would read if there were no watermark.

    ``ids`` is truncated before the page's first element without an integer id. ``is_broken`` flags
    such pages, as well as pages with no JSON array.
    """
    raw_ids_expr = _if_http_ok(
        f"transform({parse_objects('body', schemas.EVENT_ID)}, event -> event.id)"
    )
    parsed = (
        pages.selectExpr(*PAGE_KEY, "fetched_at", f"{raw_ids_expr} AS id_texts")
        .dropDuplicates(PAGE_KEY)
        .selectExpr(
            "*",
            f"transform(coalesce(id_texts, array()), id -> {to_integer('id')}) AS numbers",
        )
        .selectExpr(
            *PAGE_KEY,
            "min(fetched_at) OVER (PARTITION BY org, poll_id) AS polled_at",
            "id_texts",
            f"slice(numbers, 1, {_count_until('numbers', 'id IS NULL')}) AS ids",
            "id_texts IS NULL OR exists(numbers, id -> id IS NULL) AS is_broken",
        )
    )
    return _truncate_polls(parsed, expr("is_broken OR array_size(ids) = 0"))


def run_polls(pages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compute the outcome of every poll after its org's checkpoint. Only ids are shuffled, never page bodies.

    Returns one row per poll with ``MANIFEST_COLUMNS``. ``outcome`` is ``landed``, ``empty``, or ``failed``
    if the poll hit an invalid page before its watermark. ``possible_gap`` means it never reached the watermark,
    so events may have expired from the feed. Landed polls also have the batch ``path`` and ``last_page``,
    which holds the page number and accepted event count of the last contributing page.
    """
    pending_pages = materialize(
        _page_ids(pages)
        .join(checkpoints.select("org", "last_poll_id"), "org", "left")
        .filter("last_poll_id IS NULL OR poll_id > last_poll_id")
    )
    poll_summaries = pending_pages.groupBy(*POLL_KEY).agg(
        expr("if(bool_or(is_broken), min(array_min(ids)), NULL) AS needs_mark"),
        expr("min_by(get(ids, 0), page_no) AS first_id"),
    )
    initial_watermarks = checkpoints.selectExpr(
        "org", f"{to_integer('last_processed_id')} AS mark"
    )
    pages_with_watermarks = (
        pending_pages.join(
            compute_prior_watermarks(poll_summaries, initial_watermarks), POLL_KEY
        )
        .selectExpr("*", f"{_count_until('ids', 'id <= mark_before')} AS new_events")
        .selectExpr(
            "*",
            "new_events < array_size(ids) AS meets_mark",
            "if(new_events > 0, page_no, NULL) AS used_page",
        )
    )
    polls = (
        _truncate_polls(pages_with_watermarks, col("meets_mark"))
        .groupBy(*POLL_KEY, "polled_at", "mark_before")
        .agg(
            expr(
                """CASE WHEN bool_or(is_broken) AND NOT bool_or(meets_mark) THEN 'failed'
                WHEN sum(new_events) > 0 THEN 'landed' ELSE 'empty' END AS outcome"""
            ),
            expr("""named_struct(
                'events', sum(new_events),
                'latest_id', min_by(get(id_texts, 0), used_page),
                'oldest_id', max_by(get(id_texts, new_events - 1), used_page),
                'last_page', max_by(struct(page_no, new_events AS events), used_page),
                'met_mark', bool_or(meets_mark)) AS batch"""),
        )
        .withColumn("batch", expr("if(outcome = 'landed', batch, NULL)"))
    )
    batch_name_expr = batch_name("batch.latest_id", "batch.oldest_id")
    return polls.selectExpr(
        *POLL_KEY,
        "polled_at",
        "mark_before",
        "outcome",
        "coalesce(batch.events, 0) AS event_count",
        "batch.latest_id",
        "batch.oldest_id",
        f"{batch_name_expr} AS batch_name",
        "mark_before IS NOT NULL AND batch.met_mark IS FALSE AS possible_gap",
        f"{batch_path('org', 'polled_at', batch_name_expr)} AS path",
        "batch.last_page",
    )


def events_after_watermark(pages: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the ``events`` accepted by :func:`run_polls` as single-line JSON, per batch ``path`` and ``page_no``."""
    array_expr = array_elements("body")
    limit_expr = (
        "if(page_no = last_page.page_no, last_page.events, CAST(event_count AS INT))"
    )
    return (
        pages.join(polls.filter("outcome = 'landed'"), POLL_KEY)
        .filter("page_no <= last_page.page_no")
        .selectExpr(
            "path", "page_no", f"slice({array_expr}, 1, {limit_expr}) AS events"
        )
        # The writer needs each batch in a single partition; deduplication reuses the same shuffle.
        .repartition("path")
        .dropDuplicates(["path", "page_no"])
    )


def advance_checkpoints(polls: DataFrame) -> DataFrame:
    """Return a new checkpoint for each org with a landed poll, using the first id of its latest batch."""
    latest_expr = "max(struct(poll_id AS last_poll_id, latest_id AS last_processed_id, polled_at AS last_run)) AS last"
    new_checkpoints = (
        polls.filter("outcome = 'landed'").groupBy("org").agg(expr(latest_expr))
    )
    return new_checkpoints.select("org", "last.*").select(
        *schemas.INGEST_CHECKPOINTS.names
    )


def missed_events(pages: DataFrame, polls: DataFrame) -> DataFrame:
    """Return new ids seen in the feed but never accepted, flagged ``lost`` once the watermark has passed them."""
    watermarks = polls.groupBy("org").agg(
        min_by("mark_before", "poll_id").alias("first_mark"),
        F.max(greatest("mark_before", expr(to_integer("latest_id")))).alias(
            "final_mark"
        ),
    )
    return (
        _explode_page_elements(
            pages,
            schemas.EVENT_ID,
            f"transform(parsed, event -> {to_integer('event.id')})",
        )
        .withColumnRenamed("element", "event_id")
        .join(
            look_up(
                polls.select(*POLL_KEY, "event_count"),
                watermarks,
                "org",
                spread_by="poll_id",
            ),
            POLL_KEY,
        )
        .filter(
            "event_id IS NOT NULL AND (first_mark IS NULL OR event_id > first_mark)"
        )
        .groupBy("org", "event_id")
        .agg(
            F.min("poll_id").alias("first_poll_id"),
            count_distinct("poll_id").alias("polls_shown"),
            expr("bool_or(event_id <= final_mark) IS TRUE AS lost"),
            expr("bool_or(delivery_no <= event_count) AS accepted"),
        )
        .filter("NOT accepted")
        .drop("accepted")
    )
