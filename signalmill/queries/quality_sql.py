"""DuckDB reference SQL for the data quality and monitoring queries."""

from signalmill.queries.common_sql import (
    AS_OF,
    LOADER_CTES,
    MODELS,
    POLLS,
    STORED_RAW,
    org_from_path,
)

_FACT_KEY = "event_date user_id repo_id event_type"

# Table name -> (row key column, space-separated non-nullable columns).
_NOT_NULL_SPECS = {
    "raw_events": ("event_id", "event_id payload"),
    "seed_suppressed_users": ("user_id", "user_id"),
    "stg_raw_events": (
        "event_id",
        "event_id event_ts user_id user_login repo_id repo_source event_type payload ingested_file loaded_at",
    ),
    "int_events_enriched": (
        "event_id",
        "event_date is_meaningful_action action_weight",
    ),
    "dim_users": ("user_id", "user_id user_login first_event_ts last_event_ts"),
    "dim_repos": ("repo_id", "repo_id repo_source"),
    "dim_event_types": ("event_type", "event_type is_meaningful_action action_weight"),
    "fct_user_repo_engagement": (
        "user_id",
        f"{_FACT_KEY} events_count meaningful_events_count engagement_score",
    ),
    "aud_high_intent_users": (
        "user_id",
        "user_id events_last_n_days meaningful_actions_last_n_days score_last_n_days",
    ),
    "aud_newly_engaged_users": (
        "user_id",
        "user_id user_login first_event_ts first_meaningful_event_ts last_event_ts audience_generated_at",
    ),
}
_UNIQUE_KEYS = (
    ("raw_events", "event_id"),
    ("stg_raw_events", "event_id"),
    ("dim_users", "user_id"),
    ("dim_repos", "repo_id"),
    ("dim_event_types", "event_type"),
    ("fct_user_repo_engagement", "grain"),
    ("aud_high_intent_users", "user_id"),
    ("aud_newly_engaged_users", "user_id"),
)
_JOIN_COLUMNS = (
    ("stg_raw_events", "event_id"),
    ("dim_users", "user_id"),
    ("dim_users", "user_login"),
    ("dim_repos", "repo_id"),
    ("dim_repos", "repo_source"),
    ("seed_suppressed_users", "user_id"),
    ("file_ledger", "path"),
)
_FACT_FOREIGN_KEYS = (
    ("fct_user_repo_engagement", "user_id", "dim_users", "user_id"),
    ("fct_user_repo_engagement", "repo_id", "dim_repos", "repo_id"),
    ("fct_user_repo_engagement", "event_type", "dim_event_types", "event_type"),
)
_OTHER_FOREIGN_KEYS = (
    ("seed_suppressed_users", "user_id", "dim_users", "user_id"),
    ("raw_events", "ingested_file", "file_ledger", "path"),
)

TABLE_NAMES = tuple(_NOT_NULL_SPECS)


def relation(table: str) -> str:
    """Return the CTE name for a table."""
    return "raw" if table == "raw_events" else table


def _null_violations_sql(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        coalesce({_NOT_NULL_SPECS[table][0]}::VARCHAR, 'null') AS row_key, count(*) AS failures
        FROM {relation(table)} WHERE {column} IS NULL GROUP BY row_key"""


def _duplicate_keys_sql(table: str, column: str) -> str:
    key_expr = f"({_FACT_KEY.replace(' ', ', ')})" if column == "grain" else column
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {key_expr}::VARCHAR AS key_value,
        count(*) AS row_count FROM {relation(table)} WHERE {key_expr} IS NOT NULL GROUP BY key_value HAVING count(*) > 1"""


def _orphan_keys_sql(
    table: str, column: str, parent_table: str, parent_key: str
) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, child.{column}::VARCHAR AS key_value,
        count(*) AS orphan_rows FROM {relation(table)} AS child ANTI JOIN {parent_table} ON {parent_table}.{parent_key} = child.{column}
        WHERE child.{column} IS NOT NULL GROUP BY key_value"""


def _failure_count_sql(
    table: str, check_name: str, column: str, count_expr: str, violations_sql: str
) -> str:
    return f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name, '{column}' AS column_name,
        coalesce(sum({count_expr}), 0)::BIGINT AS failures FROM ({violations_sql})"""


_NOT_NULL_COLUMNS = [
    (table, column)
    for table, (_, columns) in _NOT_NULL_SPECS.items()
    for column in columns.split()
]

CHECK_RESULTS = " UNION ALL ".join(
    [
        _failure_count_sql(
            table, "not_null", column, "failures", _null_violations_sql(table, column)
        )
        for table, column in _NOT_NULL_COLUMNS
    ]
    + [
        _failure_count_sql(
            table, "unique", column, "1", _duplicate_keys_sql(table, column)
        )
        for table, column in _UNIQUE_KEYS
    ]
    + [
        _failure_count_sql(
            fk[0], "relationships", fk[1], "orphan_rows", _orphan_keys_sql(*fk)
        )
        for fk in _FACT_FOREIGN_KEYS
    ]
)

QUALITY_REPORT = f"WITH {MODELS} SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM ({CHECK_RESULTS})"

CHECK_NOT_NULL = f"WITH {MODELS} " + " UNION ALL ".join(
    _null_violations_sql(*check) for check in _NOT_NULL_COLUMNS
)

CHECK_UNIQUE = f"WITH {MODELS} " + " UNION ALL ".join(
    _duplicate_keys_sql(*check) for check in _JOIN_COLUMNS
)

CHECK_RELATIONSHIPS = f"WITH {MODELS} " + " UNION ALL ".join(
    _orphan_keys_sql(*fk) for fk in _FACT_FOREIGN_KEYS + _OTHER_FOREIGN_KEYS
)

CHECK_FRESHNESS = f"""WITH raw AS ({STORED_RAW}),
latest AS (
    SELECT 'table' AS scope, 'raw_events' AS name, max(loaded_at) AS max_loaded_at FROM raw
    UNION ALL
    SELECT 'org', {org_from_path("ingested_file")} AS org, max(loaded_at) FROM raw WHERE org IS NOT NULL GROUP BY org)
SELECT *, floor(date_diff('microsecond', max_loaded_at, {AS_OF}) / 1000000)::BIGINT AS age_seconds,
    CASE WHEN max_loaded_at >= {AS_OF} - INTERVAL 2 DAY THEN 'pass'
        WHEN max_loaded_at >= {AS_OF} - INTERVAL 7 DAY THEN 'warn' ELSE 'error' END AS status
FROM latest"""

ORG_FLOW_STATUS = f"""WITH {POLLS}, {LOADER_CTES},
loads AS (SELECT {org_from_path("ingested_file")} AS org, max(loaded_at) AS latest FROM raw_before GROUP BY org),
orgs AS (SELECT org FROM polls UNION SELECT org FROM pending UNION SELECT org FROM loads WHERE org IS NOT NULL),
figures AS (
    SELECT org, (SELECT count(*) FROM polls WHERE org = orgs.org AND outcome = 'failed') AS failed_polls,
        (SELECT count(*) FROM polls WHERE org = orgs.org AND possible_gap) AS possible_gaps,
        (SELECT arg_max(outcome, poll_id) FROM polls WHERE org = orgs.org) AS last_poll,
        (SELECT count(*) FROM pending WHERE org = orgs.org) AS pending_files,
        (SELECT count(*) FROM pending JOIN copies ON path = ingested_file WHERE org = orgs.org AND status != 'loaded')
            AS blocked_events,
        (SELECT stop FROM stops WHERE org = orgs.org) AS first_bad_file,
        (SELECT latest FROM loads WHERE org = orgs.org) AS max_loaded_at
    FROM orgs)
SELECT *, CASE WHEN first_bad_file IS NOT NULL THEN 'bad_file' WHEN last_poll = 'failed' THEN 'feed'
    WHEN pending_files > 0 THEN 'backlog' ELSE 'none' END AS bottleneck
FROM figures"""

FACT_COVERAGE = f"""WITH {MODELS}
SELECT loaded_at::DATE AS load_date,
    CASE WHEN event_date IS NULL THEN 'no_date' WHEN user_id IS NULL THEN 'no_user' WHEN repo_id IS NULL THEN 'no_repo'
        WHEN event_type IS NULL THEN 'no_type' ELSE 'counted' END AS outcome,
    count(*) AS events, sum(action_weight)::BIGINT AS score
FROM int_events_enriched GROUP BY ALL"""

LOAD_LAG_PROFILE = f"""WITH {MODELS},
lags AS (
    SELECT loaded_at::DATE AS load_date, date_diff('second', event_ts, date_trunc('second', loaded_at)) AS lag
    FROM stg_raw_events WHERE event_ts IS NOT NULL)
SELECT load_date, count(*) AS events, count(*) FILTER (lag > 86400) AS late_events,
    count(*) FILTER (lag < 0) AS future_events,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS p50_lag,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag
FROM lags GROUP BY load_date"""

PAYLOAD_FIELD_PROFILE = f"""WITH {MODELS},
top_level AS (
    SELECT event_id, '$' AS parent, entry.key AS field, entry.type, entry.value
    FROM documents, json_each(doc) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY event_id, entry.key)),
second_level AS (
    SELECT event_id, '$.' || holder.field AS parent, entry.key AS field, entry.type, entry.value
    FROM (FROM top_level WHERE type = 'OBJECT') AS holder, json_each(holder.value) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY event_id, holder.field, entry.key))
SELECT event_type, parent, field,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS events, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (FROM top_level UNION ALL FROM second_level) JOIN stg_raw_events USING (event_id) GROUP BY ALL"""
