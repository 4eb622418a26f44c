"""DuckDB SQL fragments shared by the expected-result queries.

Each rule is implemented as simply as possible and independently of the Spark code, so the two
implementations can validate each other. Timestamps are timezone-naive UTC.
"""

AS_OF = "TIMESTAMP '2025-04-01 06:00:00'"
PREVIOUS_RUN_AT = "TIMESTAMP '2025-03-15 00:00:00'"
WINDOW_START = "DATE '2025-03-02'"

IS_SUPPRESSED = "coalesce(user_id IN (SELECT user_id FROM suppressed_users), false)"


def strict_json_type(text: str) -> str:
    """Return SQL for a string's JSON type, or null if malformed. Rejects trailing commas and NaN, unlike DuckDB."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN try(json_type({text})) END"


def json_field(document: str, *keys: str) -> str:
    """Return SQL that extracts a nested JSON value. Uses the last duplicate key, whereas DuckDB uses the first."""
    for key in keys:
        position = f"list_position(list_reverse(json_keys({document})), '{key}')"
        document = f"list_reverse(json_extract({document}, '$.*'))[{position}]"
    return document


def json_text(document: str, *keys: str) -> str:
    """Return SQL that extracts a JSON field as a string."""
    return f"json_extract_string({json_field(document, *keys)}, '$')"


def integer(text: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, or null if invalid."""
    return f"try_cast(regexp_extract({text}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a string in the event timestamp format, or null if invalid."""
    parsed = f"try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ')"
    return f"CASE WHEN year({parsed}) >= 1 AND strftime({parsed}, '%Y-%m-%dT%H:%M:%SZ') = {text} THEN {parsed} END"


def org_from_path(path: str) -> str:
    """Return SQL that extracts the org from a lake path, or null if absent."""
    return f"nullif(regexp_extract({path}, '^source=github/org=([^/]+)/', 1), '')"


def hour_from_path(path: str) -> str:
    """Return SQL that parses the landing hour from a lake path, or null if absent or invalid."""
    partition = rf"regexp_extract({path}, '^source=github/org=[^/]+/(year=\d{{4}}/month=\d\d/day=\d\d/hour=\d\d)/', 1)"
    return f"try_strptime({partition}, 'year=%Y/month=%m/day=%d/hour=%H')"


def event_weight(event_type: str, push: int = 3, watch: int = 1) -> str:
    """Return SQL that maps a staged event type to its weight."""
    return f"""CASE {event_type}
        WHEN 'PULLREQUESTEVENT' THEN 5 WHEN 'PUSHEVENT' THEN {push}
        WHEN 'ISSUESEVENT' THEN 2 WHEN 'ISSUECOMMENTEVENT' THEN 2 WHEN 'PULLREQUESTREVIEWCOMMENTEVENT' THEN 2
        WHEN 'CREATEEVENT' THEN 1 WHEN 'WATCHEVENT' THEN {watch} ELSE 0 END"""


STORED_RAW = (
    "SELECT * REPLACE (loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM raw_events"
)


def models(
    raw: str = STORED_RAW,
    as_of: str = AS_OF,
    seed: str = "SELECT * FROM suppressed_users",
) -> str:
    """Return a CTE for ``raw`` and one for each model, named after that model."""
    return f"""
raw AS ({raw}),
seed_suppressed_users AS ({seed}),
documents AS MATERIALIZED (
    SELECT *, CASE WHEN {strict_json_type("payload")} = 'OBJECT' THEN payload END AS doc FROM raw),
texts AS MATERIALIZED (
    SELECT event_id, payload, ingested_file, loaded_at,
        {json_text("doc", "created_at")} AS created_at, {json_text("doc", "type")} AS type,
        {json_text("doc", "actor", "id")} AS actor_id, {json_text("doc", "actor", "login")} AS login,
        {json_text("doc", "repo", "id")} AS repo_key, {json_text("doc", "repo", "name")} AS name
    FROM documents),
stg_raw_events AS (
    SELECT event_id, {parse_timestamp("created_at")} AS event_ts,
        {integer("actor_id")} AS user_id, lower(trim(login, ' ')) AS user_login,
        {integer("repo_key")} AS repo_id, lower(trim(name, ' ')) AS repo_source,
        upper(trim(type, ' ')) AS event_type, payload, ingested_file, loaded_at
    FROM texts),
int_events_enriched AS (
    SELECT event_id, event_ts, CAST(event_ts AS DATE) AS event_date, user_id, user_login, repo_id, repo_source,
        event_type, payload, loaded_at,
        {event_weight("event_type")} > 0 AS is_meaningful_action, {event_weight("event_type")} AS action_weight
    FROM stg_raw_events),
dim_users AS (
    SELECT user_id, min(user_login) AS user_login, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
        min(event_ts) FILTER (is_meaningful_action) AS first_meaningful_event_ts,
        max(event_ts) FILTER (is_meaningful_action) AS last_meaningful_event_ts
    FROM int_events_enriched GROUP BY user_id),
dim_repos AS (
    SELECT DISTINCT repo_id, repo_source FROM int_events_enriched
    WHERE repo_id IS NOT NULL AND repo_source IS NOT NULL),
dim_event_types AS (
    SELECT event_type, bool_or(is_meaningful_action) AS is_meaningful_action, max(action_weight) AS action_weight
    FROM int_events_enriched WHERE event_type IS NOT NULL GROUP BY event_type),
fct_user_repo_engagement AS (
    SELECT event_date, user_id, repo_id, event_type, count(*) AS events_count,
        count(*) FILTER (is_meaningful_action) AS meaningful_events_count,
        sum(action_weight)::BIGINT AS engagement_score, {as_of} AS transformed_at
    FROM int_events_enriched
    WHERE event_date IS NOT NULL AND user_id IS NOT NULL AND repo_id IS NOT NULL AND event_type IS NOT NULL
    GROUP BY event_date, user_id, repo_id, event_type),
reachable_fact AS (SELECT * FROM fct_user_repo_engagement WHERE NOT {IS_SUPPRESSED}),
window_totals AS (
    SELECT user_id, sum(events_count)::BIGINT AS events_last_n_days,
        sum(meaningful_events_count)::BIGINT AS meaningful_actions_last_n_days,
        sum(engagement_score)::BIGINT AS score_last_n_days
    FROM fct_user_repo_engagement WHERE event_date >= CAST({as_of} AS DATE) - 30 GROUP BY user_id),
aud_high_intent_users AS (
    SELECT user_id, user_login, events_last_n_days, meaningful_actions_last_n_days, score_last_n_days,
        {as_of} AS audience_generated_at
    FROM window_totals JOIN dim_users USING (user_id)
    WHERE (score_last_n_days >= 10 OR meaningful_actions_last_n_days >= 5) AND NOT {IS_SUPPRESSED}),
aud_newly_engaged_users AS (
    SELECT user_id, user_login, first_event_ts, first_meaningful_event_ts, last_event_ts,
        {as_of} AS audience_generated_at
    FROM dim_users WHERE first_event_ts >= {as_of} - INTERVAL 14 DAY AND NOT {IS_SUPPRESSED})"""


MODELS = models()


def loader_ctes(
    lake: str = "SELECT path, content FROM lake_files",
    ledger: str = "SELECT path FROM file_ledger",
    raw: str = STORED_RAW,
    loaded_at: str = AS_OF,
) -> str:
    """Return the CTEs for one loader run, ending in ``raw_after_load`` and ``raw_after_upsert``."""
    dedup_clause = "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_file DESC, line_no DESC) = 1"
    return rf"""
raw_before AS ({raw}),
files AS (
    SELECT path, content, {org_from_path("path")} AS org, path IN ({ledger}) AS in_ledger
    FROM ({lake}) WHERE {org_from_path("path")} IS NOT NULL AND ends_with(path, '.ndjson')),
all_lines AS (
    SELECT path, generate_subscripts(parts, 1)::INT AS line_no, trim(unnest(parts), ' ' || chr(9)) AS line
    FROM (SELECT path, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM files)),
typed_lines AS MATERIALIZED (
    SELECT *, {strict_json_type("line")} AS kind, CASE WHEN kind = 'OBJECT' THEN line END AS doc
    FROM all_lines WHERE line != ''),
lines AS (
    SELECT *, CASE WHEN kind IS NULL THEN 'malformed' WHEN kind != 'OBJECT' THEN 'not_object'
        WHEN {json_text("doc", "id")} IS NULL THEN 'missing_id' END AS reason
    FROM typed_lines),
copies AS (
    SELECT {json_text("doc", "id")} AS event_id, {json_text("doc", "created_at")} AS event_ts,
        {json_text("doc", "actor", "id")} AS user_id, {json_text("doc", "actor", "login")} AS user_login,
        {json_text("doc", "repo", "name")} AS repo_source, {json_text("doc", "type")} AS event_type,
        line AS payload, path AS ingested_file, {loaded_at} AS loaded_at, line_no
    FROM lines WHERE reason IS NULL),
stops AS (
    SELECT org, min(path) AS stop FROM files
    WHERE NOT in_ledger AND path IN (SELECT path FROM lines WHERE reason IS NOT NULL) GROUP BY org),
pending AS (
    SELECT path, org,
        CASE WHEN stop IS NULL OR path < stop THEN 'loaded' WHEN path = stop THEN 'failed' ELSE 'blocked' END AS status
    FROM files LEFT JOIN stops USING (org) WHERE NOT in_ledger),
loaded AS (
    SELECT * EXCLUDE (line_no) FROM copies
    WHERE ingested_file IN (SELECT path FROM pending WHERE status = 'loaded') {dedup_clause}),
upserted AS (SELECT * EXCLUDE (line_no) FROM copies WHERE ingested_file IN (SELECT path FROM pending) {dedup_clause}),
raw_after_load AS (FROM loaded UNION ALL FROM raw_before WHERE event_id NOT IN (SELECT event_id FROM loaded)),
raw_after_upsert AS (FROM upserted UNION ALL FROM raw_before WHERE event_id NOT IN (SELECT event_id FROM upserted))"""


LOADER_CTES = loader_ctes()
RAW_AFTER_LOAD = f"WITH {LOADER_CTES} SELECT * FROM raw_after_load"
RAW_AFTER_UPSERT = f"WITH {LOADER_CTES} SELECT * FROM raw_after_upsert"

# Process each org's polls sequentially. An item is a JSON array element, or a placeholder for a page with none.
POLLS = f"""RECURSIVE
arrays AS MATERIALIZED (
    SELECT DISTINCT org, poll_id, page_no, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
        CASE WHEN http_status = 200 AND {strict_json_type("body")} = 'ARRAY' THEN body END AS body
    FROM feed_pages),
items AS MATERIALIZED (
    SELECT *, {json_text("element", "id")} AS event_id,
        row_number() OVER (PARTITION BY org, poll_id ORDER BY page_no, pos)::INT AS item_no
    FROM (
        SELECT org, poll_id, page_no, generate_subscripts(json_extract(body, '$[*]'), 1)::INT - 1 AS pos,
            unnest(json_extract(body, '$[*]')) AS element, 'element' AS kind
        FROM arrays
        UNION ALL
        SELECT org, poll_id, page_no, 0, NULL, if(body IS NULL, 'broken', 'empty')
        FROM arrays WHERE body IS NULL OR json_array_length(body) = 0)),
delivered AS (
    FROM items QUALIFY bool_and(kind = 'element') OVER (PARTITION BY org, poll_id ORDER BY item_no)),
poll_items AS MATERIALIZED (
    SELECT org, poll_id, row_number() OVER (PARTITION BY org ORDER BY poll_id) AS poll_no,
        list_append(list({integer("event_id")} ORDER BY item_no), NULL) AS ids,
        list_append(list(kind ORDER BY item_no), 'empty') AS kinds, list(event_id ORDER BY item_no) AS id_texts
    FROM items GROUP BY org, poll_id),
walk AS (
    SELECT DISTINCT org, 0::BIGINT AS poll_no, NULL::BIGINT AS mark_before, 0 AS stop, false AS failed, 0 AS accepted,
        {integer("last_processed_id")} AS mark
    FROM poll_items LEFT JOIN ingest_checkpoints USING (org)
    UNION ALL
    SELECT org, poll_no, mark_before, stop, ids[stop] IS NULL AND kinds[stop] != 'empty' AS has_failed,
        if(has_failed, 0, stop - 1) AS taken, if(taken > 0, ids[1], mark_before)
    FROM (
        SELECT poll_items.*, walk.mark AS mark_before,
            list_position(list_transform(ids, lambda id: id IS NULL OR id <= walk.mark), true) AS stop
        FROM walk JOIN poll_items ON poll_items.org = walk.org AND poll_items.poll_no = walk.poll_no + 1)),
polls AS (
    SELECT org, poll_id, polled_at, mark_before, mark AS mark_after,
        CASE WHEN failed THEN 'failed' WHEN accepted > 0 THEN 'landed' ELSE 'empty' END AS outcome,
        accepted::BIGINT AS event_count,
        if(accepted > 0, id_texts[1], NULL) AS latest_id, id_texts[accepted] AS oldest_id,
        'events-latest-' || latest_id || '-oldest-' || oldest_id AS batch_name,
        accepted > 0 AND mark_before IS NOT NULL AND ids[stop] IS NULL AS possible_gap
    FROM walk JOIN poll_items USING (org, poll_no)
    JOIN (SELECT org, poll_id, min(fetched_at) AS polled_at FROM arrays GROUP BY ALL) USING (org, poll_id)),
accepted AS (SELECT * FROM items JOIN polls USING (org, poll_id) WHERE item_no <= event_count)"""
