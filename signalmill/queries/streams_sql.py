"""DuckDB reference SQL for the output of the streaming queries after all input is processed."""

from signalmill.queries.common_sql import (
    MODELS,
    POLLS,
    RAW_AFTER_UPSERT,
    parse_timestamp,
    json_text,
    models,
    event_weight,
)

STREAM_INGEST_POLLS = f"WITH {POLLS} SELECT org, poll_id, item_no AS line_no, event_id, mark_before FROM accepted"

STREAM_HOURLY_ACTIVITY = f"""WITH {POLLS},
shown AS (
    SELECT org, event_id, {json_text("element", "created_at")} AS created_at,
        upper(trim({json_text("element", "type")}, ' ')) AS event_type
    FROM items WHERE event_id IS NOT NULL)
SELECT org, date_trunc('hour', {parse_timestamp("created_at")}) AS event_hour, event_type, count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) * {event_weight("event_type")} AS engagement_score
FROM shown WHERE event_hour IS NOT NULL GROUP BY org, event_hour, event_type"""

# The stream sets ``loaded_at`` to the processing time, so it is non-deterministic and excluded here.
STREAM_LOAD_NEW_FILES = f"SELECT * EXCLUDE (loaded_at) FROM ({RAW_AFTER_UPSERT})"

STREAM_ENGAGEMENT_FACT = f"""WITH {models(RAW_AFTER_UPSERT)}
SELECT * EXCLUDE (transformed_at) FROM fct_user_repo_engagement"""

STREAM_HIGH_INTENT_USERS = f"""WITH {MODELS}
SELECT * EXCLUDE (user_login, audience_generated_at) FROM aud_high_intent_users"""

STREAM_FIRST_SEEN_USERS = f"""WITH {MODELS}
SELECT *, (user_id IN (SELECT user_id FROM aud_newly_engaged_users)) IS TRUE AS is_newly_engaged
FROM dim_users WHERE user_id IS NOT NULL"""
