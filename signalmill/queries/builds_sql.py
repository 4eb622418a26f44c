"""Expected results of the build, incremental and delivery queries, as DuckDB SQL."""

from signalmill.queries.common_sql import (
    PREVIOUS_RUN_AT,
    MODELS,
    POLLS,
    RAW_AFTER_LOAD,
    STORED_RAW,
    integer,
    strict_json_type,
    json_text,
    loader_ctes,
    models,
    event_weight,
)
from signalmill.queries.quality_sql import CHECK_RESULTS, TABLE_NAMES, relation

_EVENT_LAYERS = ("raw_events", "stg_raw_events", "int_events_enriched")
_AUDIENCE_INPUTS = (*_EVENT_LAYERS, "dim_users", "seed_suppressed_users")

# Transitive upstream dependencies per table. The dimension and fact tables default to the three event layers.
_UPSTREAM = {
    "raw_events": (),
    "seed_suppressed_users": (),
    "stg_raw_events": _EVENT_LAYERS[:1],
    "int_events_enriched": _EVENT_LAYERS[:2],
    "aud_high_intent_users": (*_AUDIENCE_INPUTS, "fct_user_repo_engagement"),
    "aud_newly_engaged_users": _AUDIENCE_INPUTS,
}

# Per mart: (text column, timestamp expression, space-separated nullable columns).
_MART_COLUMNS = {
    "dim_users": (
        "user_login",
        "last_event_ts",
        "user_id user_login first_event_ts last_event_ts first_meaningful_event_ts last_meaningful_event_ts",
    ),
    "dim_repos": ("repo_source", "NULL", ""),
    "dim_event_types": ("event_type", "NULL", ""),
    "fct_user_repo_engagement": ("event_type", "transformed_at", ""),
    "aud_high_intent_users": ("user_login", "audience_generated_at", "user_login"),
    "aud_newly_engaged_users": (
        "user_login",
        "greatest(last_event_ts, audience_generated_at)",
        "user_id user_login first_meaningful_event_ts",
    ),
}
_SCORE_COLUMNS = {
    "int_events_enriched": "action_weight",
    "dim_event_types": "action_weight",
    "fct_user_repo_engagement": "engagement_score",
    "aud_high_intent_users": "score_last_n_days",
}
_RUN_TIMESTAMP_COLUMNS = {
    "fct_user_repo_engagement": "transformed_at",
    "aud_high_intent_users": "audience_generated_at",
    "aud_newly_engaged_users": "audience_generated_at",
}


def _has_users(table: str) -> bool:
    return table not in ("dim_repos", "dim_event_types")


def _cutoff(target: str, lookback_days: int) -> str:
    return f"(SELECT coalesce(max(loaded_at) - INTERVAL {lookback_days} DAY, TIMESTAMP '1900-01-01') FROM {target})"


def _earlier(table: str) -> str:
    return f"{table} WHERE loaded_at < {PREVIOUS_RUN_AT}"


def figures(table: str) -> str:
    """Return SQL for a table's row count, distinct users, total score, latest load time and run timestamp."""
    distinct_users = "count(DISTINCT user_id)" if _has_users(table) else "NULL"
    return f"""SELECT '{table}' AS table_name, count(*) AS row_count, {distinct_users}::BIGINT AS distinct_users,
        sum({_SCORE_COLUMNS.get(table, "NULL")})::BIGINT AS total_score,
        max({"loaded_at" if table in _EVENT_LAYERS else "NULL"}::TIMESTAMP) AS latest_loaded_at,
        max({_RUN_TIMESTAMP_COLUMNS.get(table, "NULL")}::TIMESTAMP) AS stamped_at
    FROM {relation(table)}"""


_FAILED_CHECKS_CTE = (
    f"failed AS MATERIALIZED (FROM ({CHECK_RESULTS}) WHERE failures > 0)"
)

_TABLE_STATS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        {"count(DISTINCT user_id)" if _has_users(table) else "NULL"} AS distinct_users,
        (SELECT count(*) FROM failed WHERE table_name = '{table}') AS failed_checks,
        EXISTS (FROM failed WHERE list_contains({list(_UPSTREAM.get(table, _EVENT_LAYERS))}, table_name)) AS is_skipped
    FROM {relation(table)}""" for table in TABLE_NAMES
)

BUILD_MODELS = f"""WITH {MODELS}, {_FAILED_CHECKS_CTE}
SELECT * EXCLUDE (is_skipped) FROM ({_TABLE_STATS}) WHERE table_name != 'raw_events' ORDER BY table_name"""

_MODELS_AFTER_QUARANTINE = models(
    f"""{STORED_RAW} WHERE event_id IN (
        WITH {MODELS} SELECT event_id FROM stg_raw_events WHERE COLUMNS(*) IS NOT NULL)""",
    seed="SELECT * FROM suppressed_users WHERE user_id IS NOT NULL",
)

BUILD_MODELS_GATED = " UNION ALL ".join(
    f"""(WITH {model_ctes}, {_FAILED_CHECKS_CTE}
    SELECT '{scenario}' AS scenario, table_name,
        CASE WHEN is_skipped THEN 'skipped' WHEN sizes.failed_checks > 0 THEN 'failed' ELSE 'passed' END AS status,
        if(is_skipped, NULL, row_count) AS row_count, if(is_skipped, NULL, failed_checks) AS failed_checks
    FROM ({_TABLE_STATS}) AS sizes)"""
    for scenario, model_ctes in (
        ("all", MODELS),
        ("screened", _MODELS_AFTER_QUARANTINE),
    )
)

DAILY_INCREMENTAL_BUILD = (
    f"WITH {models(RAW_AFTER_LOAD)} SELECT * FROM fct_user_repo_engagement"
)

_LAKE_AFTER_INGEST = f"""WITH {POLLS},
batches AS (
    SELECT 'source=github/org=' || org || strftime(polled_at, '/year=%Y/month=%m/day=%d/hour=%H/')
        || batch_name || '.ndjson' AS path, string_agg(element::VARCHAR, chr(10) ORDER BY item_no) AS content
    FROM accepted GROUP BY 1)
FROM batches UNION ALL SELECT path, content FROM lake_files WHERE path NOT IN (SELECT path FROM batches)"""

FEED_TO_AUDIENCES = f"""WITH {models(f"WITH {loader_ctes(_LAKE_AFTER_INGEST)} SELECT * FROM raw_after_load")}
SELECT 'high_intent' AS audience, user_id, dim_users.user_login, first_event_ts, last_event_ts, score_last_n_days
FROM aud_high_intent_users JOIN dim_users USING (user_id)
UNION ALL
SELECT 'newly_engaged', user_id, user_login, first_event_ts, last_event_ts, NULL FROM aud_newly_engaged_users"""

EXPORT_MARTS_TO_WAREHOUSE = f"WITH {MODELS} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        {" + ".join(["0", *(f"count(*) - count({column})" for column in nullable_columns.split())])} AS null_cells,
        coalesce(sum(length({text_column})), 0)::BIGINT AS text_chars,
        {"max(user_id)" if _has_users(table) else "NULL"} AS max_user_id, max({ts_expr}::TIMESTAMP) AS latest_ts
    FROM {table}"""
    for table, (text_column, ts_expr, nullable_columns) in _MART_COLUMNS.items()
)

PUBLISH_LAYER_VIEWS = f"""WITH {MODELS}
SELECT 'stg_raw_events' AS view_name, event_type, count(*) AS row_count, max(loaded_at) AS latest_loaded_at,
    NULL::BIGINT AS total_weight
FROM stg_raw_events GROUP BY event_type
UNION ALL
SELECT 'int_events_enriched', event_type, count(*), max(loaded_at), sum(action_weight)::BIGINT
FROM int_events_enriched GROUP BY event_type"""

WAREHOUSE_CATALOG = " UNION ALL ".join(
    f"""(WITH {model_ctes}
    SELECT '{phase}' AS phase, * EXCLUDE (stamped_at) FROM ({" UNION ALL ".join(map(figures, TABLE_NAMES))}))"""
    for phase, model_ctes in (("built", MODELS), ("refreshed", models(RAW_AFTER_LOAD)))
)

_ERASED_USER_IDS = "(SELECT user_id FROM suppressed_users WHERE user_id IS NOT NULL)"
_REMAINING_RAW = f"""{STORED_RAW} WHERE ({integer("user_id")} IN {_ERASED_USER_IDS}) IS NOT TRUE
    AND event_id NOT IN (WITH {MODELS} SELECT event_id FROM stg_raw_events WHERE user_id IN {_ERASED_USER_IDS})"""
_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS name, count(*) AS n FROM {relation(table)}"
    for table in TABLE_NAMES
)

ERASE_USERS = rf"""WITH ended_lines AS (
    SELECT path, unnest(regexp_extract_all(content, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+')) AS ended FROM lake_files),
objects AS MATERIALIZED (
    SELECT *, trim(ended, ' ' || chr(9) || chr(10) || chr(13)) AS line,
        CASE WHEN {strict_json_type("line")} = 'OBJECT' THEN line END AS doc
    FROM ended_lines),
judged AS (SELECT *, ({integer(json_text("doc", "actor", "id"))} IN {_ERASED_USER_IDS}) IS NOT TRUE AS stays FROM objects),
earlier AS (WITH {MODELS} {_ROW_COUNTS}),
later AS (WITH {models(_REMAINING_RAW)} {_ROW_COUNTS})
SELECT 'lake' AS store, path AS name, count(*) FILTER (line != '') AS rows_before,
    count(*) FILTER (line != '' AND stays) AS rows_after,
    coalesce(sum(strlen(ended)) FILTER (stays), 0)::BIGINT AS bytes_after
FROM lake_files LEFT JOIN judged USING (path) GROUP BY path
UNION ALL
SELECT 'warehouse', name, earlier.n, later.n, NULL FROM earlier JOIN later USING (name)"""

LOOKBACK_SLICE = f"""WITH raw AS ({STORED_RAW})
SELECT event_id, loaded_at, {_cutoff(_earlier("raw"), 1)} AS cutoff,
    event_id IN (SELECT event_id FROM {_earlier("raw")}) AS in_target
FROM raw WHERE loaded_at >= {_cutoff(_earlier("raw"), 1)}"""

MERGE_STAGED_EVENTS = f"""WITH target AS (WITH {MODELS} FROM stg_raw_events),
delta AS (WITH {models(RAW_AFTER_LOAD)} FROM stg_raw_events WHERE loaded_at >= {_cutoff("target", 1)})
SELECT *, if(event_id IN (SELECT event_id FROM target), 'updated', 'inserted') AS merge_action FROM delta
UNION ALL
SELECT *, 'kept' FROM target WHERE event_id NOT IN (SELECT event_id FROM delta)"""

REWEIGHT_WITHIN_LOOKBACK = f"""WITH {MODELS},
weighed AS (
    SELECT *, {event_weight("event_type", push=4, watch=2)} AS revised,
        if(loaded_at >= {_cutoff(_earlier("raw"), 7)}, revised, action_weight) AS stored
    FROM int_events_enriched)
SELECT event_id, event_type, loaded_at, stored AS action_weight, stored != revised AS is_stale FROM weighed"""

REFRESH_FACT_CHANGES = f"""WITH old_fact AS (WITH {MODELS} FROM fct_user_repo_engagement),
new_fact AS ({DAILY_INCREMENTAL_BUILD})
SELECT event_date, user_id, repo_id, event_type,
    CASE WHEN old_fact.events_count IS NULL THEN 'insert' WHEN new_fact.events_count IS NULL THEN 'delete'
        ELSE 'update' END AS change_kind,
    coalesce(old_fact.events_count, 0) AS events_before, coalesce(new_fact.events_count, 0) AS events_after,
    coalesce(old_fact.engagement_score, 0) AS score_before, coalesce(new_fact.engagement_score, 0) AS score_after
FROM old_fact FULL JOIN new_fact USING (event_date, user_id, repo_id, event_type)
WHERE old_fact.events_count IS DISTINCT FROM new_fact.events_count"""
