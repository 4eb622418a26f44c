"""Expected results of the loading queries, as DuckDB SQL."""

from signalmill.queries.common_sql import (
    AS_OF,
    LOADER_CTES,
    RAW_AFTER_LOAD,
    hour_from_path,
    parse_timestamp,
    models,
    org_from_path,
)

_QUALIFY_LATEST_RECORD = "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_file DESC, line_no DESC) = 1"

LOAD_LAKE_TO_RAW = RAW_AFTER_LOAD

UPSERT_WITH_QUARANTINE = f"""WITH {LOADER_CTES}
SELECT *, CASE WHEN event_id NOT IN (SELECT event_id FROM upserted) THEN 'kept'
    WHEN event_id IN (SELECT event_id FROM raw_events) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM raw_after_upsert"""

REPLAY_LAKE_WINDOW = f"""WITH {LOADER_CTES},
replayed AS (
    FROM copies
    WHERE {hour_from_path("ingested_file")} >= TIMESTAMP '2025-03-16' AND {hour_from_path("ingested_file")} < TIMESTAMP '2025-03-28'
    {_QUALIFY_LATEST_RECORD})
SELECT replayed.event_id, replayed.ingested_file, replayed.payload,
    CASE WHEN raw_events.event_id IS NULL THEN 'inserted'
        WHEN raw_events.payload = replayed.payload THEN 'unchanged' ELSE 'changed' END AS effect
FROM replayed LEFT JOIN raw_events ON raw_events.event_id = replayed.event_id"""

PENDING_FILES = f"""WITH {LOADER_CTES}
SELECT path, org, {hour_from_path("path")} AS landed_hour, strlen(content) AS size_bytes,
    row_number() OVER (PARTITION BY org ORDER BY path)::INT AS load_order,
    EXISTS (FROM file_ledger AS done WHERE {org_from_path("done.path")} = files.org AND done.path > files.path) AS is_late
FROM files WHERE NOT in_ledger"""

SCAN_NDJSON = f"WITH {LOADER_CTES} SELECT path, line_no, line FROM lines"

CHECK_NDJSON = f"WITH {LOADER_CTES} SELECT path, line_no, reason FROM lines WHERE reason IS NOT NULL"

FLATTEN_RAW_EVENTS = f"WITH {LOADER_CTES} SELECT * FROM copies WHERE ingested_file IN (SELECT path FROM pending)"

ADVANCE_FILE_LEDGER = f"""WITH {LOADER_CTES}
SELECT path, max(updated_at) AT TIME ZONE 'UTC' AS updated_at, false AS is_new FROM file_ledger GROUP BY path
UNION ALL
SELECT path, {AS_OF}, true FROM pending WHERE status = 'loaded'"""

LOAD_AUDIT = f"""WITH {LOADER_CTES},
per_file AS (
    SELECT path, org, status, (SELECT count(*) FROM lines WHERE lines.path = files.path) AS line_count
    FROM files LEFT JOIN pending USING (path, org))
SELECT CASE WHEN path IS NOT NULL THEN 'file' WHEN org IS NOT NULL THEN 'org' ELSE 'run' END AS level,
    coalesce(path, org, 'all') AS name, count(*) AS total_files, count(status) AS new_files,
    count(*) FILTER (status = 'loaded') AS loaded_files, count(*) FILTER (status = 'failed') AS failed_files,
    count(*) FILTER (status = 'blocked') AS blocked_files,
    coalesce(sum(line_count) FILTER (status = 'loaded'), 0)::BIGINT AS events_read
FROM per_file GROUP BY ROLLUP (org, path)"""

COMPACT_LAKE = f"""WITH {LOADER_CTES},
kept AS (SELECT *, count(*) OVER (PARTITION BY event_id) - 1 AS dropped FROM copies {_QUALIFY_LATEST_RECORD})
SELECT CAST({parse_timestamp("event_ts")} AS DATE) AS event_date, count(*) AS events,
    count(DISTINCT {org_from_path("ingested_file")}) AS orgs, count(DISTINCT ingested_file) AS source_files,
    sum(dropped)::BIGINT AS copies_dropped, sum(length(payload))::BIGINT AS json_chars
FROM kept GROUP BY 1"""

RECONCILE_LAKE_WITH_RAW = f"""WITH {LOADER_CTES},
in_file AS (SELECT ingested_file AS path, event_id, arg_max(payload, line_no) AS line FROM copies GROUP BY ALL),
compared AS (
    SELECT path, in_ledger, count(in_file.event_id) AS event_ids,
        count(in_file.event_id) - count(raw_events.event_id) AS missing_ids,
        count(*) FILTER (ingested_file = path AND payload IS DISTINCT FROM line) AS stale_ids
    FROM files LEFT JOIN in_file USING (path) LEFT JOIN raw_events ON raw_events.event_id = in_file.event_id
    GROUP BY path, in_ledger)
SELECT *, CASE WHEN in_ledger AND (missing_ids > 0 OR stale_ids > 0) THEN 'drifted' WHEN in_ledger THEN 'ok'
    WHEN path IN (SELECT ingested_file FROM raw_events) THEN 'unrecorded' ELSE 'pending' END AS verdict
FROM compared"""

REDELIVERED_EVENTS = f"""WITH {LOADER_CTES},
versions AS (
    WITH {models("SELECT * FROM copies")}
    SELECT event_id, count(DISTINCT (event_ts, user_id, user_login, repo_id, repo_source, event_type)) AS model_versions
    FROM stg_raw_events GROUP BY event_id)
SELECT event_id, count(*) AS copies, count(DISTINCT ingested_file) AS files, count(DISTINCT payload) AS text_versions,
    model_versions, max(ingested_file) AS winning_path, last(line_no ORDER BY ingested_file, line_no) AS winning_line
FROM copies JOIN versions USING (event_id) GROUP BY event_id, model_versions HAVING count(*) > 1"""
