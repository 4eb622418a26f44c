"""Expected results of the ingestion queries, as DuckDB SQL. ``event_json`` may be serialized differently."""

from signalmill.queries.common_sql import POLLS, integer, json_text

INGEST_FEED_TO_LAKE = f"""WITH {POLLS}
SELECT org, batch_name, item_no AS line_no, event_id, date_trunc('hour', polled_at) AS landed_hour,
    element::VARCHAR AS event_json
FROM accepted"""

EXPLODE_EVENT_PAGES = f"""WITH {POLLS}
SELECT org, poll_id, page_no, pos, item_no AS delivery_no, event_id, {json_text("element", "type")} AS event_type,
    {json_text("element", "created_at")} AS created_at, element::VARCHAR AS event_json
FROM delivered"""

BATCH_MANIFEST = f"WITH {POLLS} SELECT * EXCLUDE (mark_after) FROM polls"

ADVANCE_WATERMARK = f"""WITH {POLLS}
SELECT org, arg_max(latest_id, poll_id) AS last_processed_id, arg_max(polled_at, poll_id) AS last_run, true AS advanced
FROM polls WHERE outcome = 'landed' GROUP BY org
UNION ALL
SELECT org, last_processed_id, last_run AT TIME ZONE 'UTC', false
FROM ingest_checkpoints WHERE org NOT IN (SELECT org FROM accepted)"""

WATERMARK_MISSED_EVENTS = f"""WITH {POLLS},
shown AS (SELECT org, poll_id, {integer("event_id")} AS id FROM delivered),
marks AS (
    SELECT org, first(mark_before ORDER BY poll_id) AS first_mark, last(mark_after ORDER BY poll_id) AS last_mark
    FROM polls GROUP BY org)
SELECT org, id AS event_id, min(poll_id) AS first_poll_id, count(DISTINCT poll_id) AS polls_shown,
    coalesce(id <= last_mark, false) AS lost
FROM shown JOIN marks USING (org)
ANTI JOIN (SELECT org, {integer("event_id")} AS id FROM accepted) USING (org, id)
WHERE id IS NOT NULL AND (first_mark IS NULL OR id > first_mark)
GROUP BY org, id, last_mark"""
