"""DuckDB reference SQL for the audience queries."""

from signalmill.queries.common_sql import (
    AS_OF,
    IS_SUPPRESSED,
    MODELS,
    STORED_RAW,
    WINDOW_START,
    models,
    org_from_path,
)

LOAD_SUPPRESSION_LIST = """
SELECT user_id, nullif(user_login, '') AS user_login, nullif(reason, '') AS reason FROM suppressed_users"""

SUPPRESSION_LIST_AUDIT = f"""WITH {MODELS},
reachable AS (SELECT user_id AS id, user_login AS login FROM stg_raw_events WHERE NOT {IS_SUPPRESSED}),
listed AS (SELECT user_id, user_login, count(*) AS entries FROM suppressed_users GROUP BY ALL)
SELECT listed.*,
    CASE WHEN listed.user_id IS NULL THEN 'no_id' WHEN dim_users.user_id IS NULL THEN 'never_seen'
        WHEN score_last_n_days >= 10 OR meaningful_actions_last_n_days >= 5
            OR first_event_ts >= {AS_OF} - INTERVAL 14 DAY THEN 'keeps_out' ELSE 'not_needed' END AS effect,
    (SELECT count(DISTINCT id) FROM reachable WHERE login != '' AND login = lower(trim(listed.user_login, ' ')))
        AS reachable_namesakes
FROM listed LEFT JOIN dim_users ON dim_users.user_id = listed.user_id
LEFT JOIN window_totals ON window_totals.user_id = listed.user_id"""

USER_WINDOW_TOTALS = f"WITH {MODELS} SELECT * FROM window_totals"

HIGH_INTENT_USERS = f"WITH {MODELS} SELECT * FROM aud_high_intent_users"

NEWLY_ENGAGED_USERS = f"WITH {MODELS} SELECT * FROM aud_newly_engaged_users"

ORG_HIGH_INTENT_USERS = f"""WITH {MODELS},
org_events AS (
    SELECT int_events_enriched.*, {org_from_path("ingested_file")} AS org,
        event_date >= {WINDOW_START} AND repo_id IS NOT NULL AND int_events_enriched.event_type IS NOT NULL AS counts
    FROM int_events_enriched JOIN raw USING (event_id))
SELECT org, user_id, min(user_login) AS user_login, count(*) FILTER (counts) AS events_last_n_days,
    count(*) FILTER (counts AND is_meaningful_action) AS meaningful_actions_last_n_days,
    (sum(action_weight) FILTER (counts))::BIGINT AS score_last_n_days
FROM org_events WHERE org IS NOT NULL AND user_id IS NOT NULL AND NOT {IS_SUPPRESSED}
GROUP BY org, user_id HAVING score_last_n_days >= 10 OR meaningful_actions_last_n_days >= 5"""

LAPSED_USERS = f"""WITH {MODELS}
SELECT user_id, user_login, last_meaningful_event_ts, sum(engagement_score)::BIGINT AS total_score,
    (CAST({AS_OF} AS DATE) - last_meaningful_event_ts::DATE)::INT AS days_inactive
FROM reachable_fact JOIN dim_users USING (user_id) WHERE last_meaningful_event_ts < {AS_OF} - INTERVAL 30 DAY
GROUP BY user_id, user_login, last_meaningful_event_ts HAVING total_score >= 10"""

AUDIENCE_DIAGNOSTICS = f"""WITH {MODELS},
classified AS (
    SELECT 'high_intent' AS audience, CASE
        WHEN (user_id IN (SELECT user_id FROM fct_user_repo_engagement)) IS NOT TRUE THEN 'no_data'
        WHEN score_last_n_days IS NULL THEN 'outside_window'
        WHEN score_last_n_days < 10 AND meaningful_actions_last_n_days < 5 THEN 'below_threshold'
        WHEN {IS_SUPPRESSED} THEN 'suppressed' ELSE 'member' END AS outcome, 1 AS users
    FROM dim_users LEFT JOIN window_totals USING (user_id)
    UNION ALL
    SELECT 'newly_engaged', CASE
        WHEN first_event_ts IS NULL THEN 'no_data'
        WHEN first_event_ts < {AS_OF} - INTERVAL 14 DAY THEN 'outside_window'
        WHEN {IS_SUPPRESSED} THEN 'suppressed' ELSE 'member' END, 1
    FROM dim_users
    UNION ALL SELECT 'high_intent', unnest(['no_data', 'outside_window', 'below_threshold', 'suppressed', 'member']), 0
    UNION ALL SELECT 'newly_engaged', unnest(['no_data', 'outside_window', 'suppressed', 'member']), 0)
SELECT audience, outcome, sum(users)::BIGINT AS users FROM classified GROUP BY ALL"""

AUDIENCE_THRESHOLD_SWEEP = f"WITH {MODELS} " + " UNION ALL ".join(
    f"""SELECT {days} AS window_days, {score} AS score_threshold, {actions} AS action_threshold,
        count(*) FILTER (NOT is_listed AND (by_score OR by_actions)) AS members,
        count(*) FILTER (NOT is_listed AND by_score AND NOT by_actions) AS score_only,
        count(*) FILTER (NOT is_listed AND by_actions AND NOT by_score) AS actions_only,
        count(*) FILTER (is_listed AND (by_score OR by_actions)) AS suppressed
    FROM (
        SELECT {IS_SUPPRESSED} AS is_listed, sum(engagement_score) >= {score} AS by_score,
            sum(meaningful_events_count) >= {actions} AS by_actions
        FROM fct_user_repo_engagement WHERE event_date >= DATE '2025-04-01' - {days} GROUP BY user_id)"""
    for days in (7, 14, 30, 60)
    for score in (5, 10, 20, 50)
    for actions in (3, 5, 10)
)

AUDIENCE_MEMBERSHIP_HISTORY = f"""WITH {MODELS},
member_dates AS (
    SELECT user_id, run_date, sum(engagement_score)::BIGINT AS score,
        run_date - row_number() OVER (PARTITION BY user_id ORDER BY run_date)::INT AS stretch
    FROM (SELECT *, event_date + unnest(range(31))::INT AS run_date FROM reachable_fact)
    WHERE run_date BETWEEN DATE '2025-01-01' AND DATE '2025-04-01'
    GROUP BY user_id, run_date HAVING score >= 10 OR sum(meaningful_events_count) >= 5)
SELECT user_id, min(run_date) AS entered_on, nullif(max(run_date), DATE '2025-04-01') + 1 AS left_on,
    count(*)::INT AS member_days, max(score) AS peak_score
FROM member_dates GROUP BY user_id, stretch"""

_LAST_WEEK_AS_OF = "TIMESTAMP '2025-03-25 06:00:00'"
_MEMBERS = """SELECT 'high_intent' AS audience, user_id, user_login FROM aud_high_intent_users
    UNION ALL SELECT 'newly_engaged', user_id, user_login FROM aud_newly_engaged_users WHERE user_id IS NOT NULL"""

AUDIENCE_CHANGES = f"""WITH today AS (WITH {MODELS} {_MEMBERS}),
last_week AS (WITH {models(f"FROM ({STORED_RAW}) WHERE loaded_at <= {_LAST_WEEK_AS_OF}", _LAST_WEEK_AS_OF)} {_MEMBERS})
SELECT audience, user_id, if(last_week.user_id IS NULL, 'add', 'remove') AS action,
    coalesce(today.user_login, last_week.user_login) AS user_login
FROM today FULL JOIN last_week USING (audience, user_id) WHERE today.user_id IS NULL OR last_week.user_id IS NULL"""
