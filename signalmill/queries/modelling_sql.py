"""Expected results of the modelling queries, as DuckDB SQL."""

from signalmill.queries.common_sql import MODELS

STAGE_EVENTS = f"WITH {MODELS} SELECT * FROM stg_raw_events"

ENRICH_EVENTS = f"WITH {MODELS} SELECT * FROM int_events_enriched"

DIM_USERS = f"WITH {MODELS} SELECT * FROM dim_users"

DIM_REPOS = f"WITH {MODELS} SELECT * FROM dim_repos"

DIM_EVENT_TYPES = f"WITH {MODELS} SELECT * FROM dim_event_types"

ENGAGEMENT_FACT = f"WITH {MODELS} SELECT * FROM fct_user_repo_engagement"


def _history(key: str, name: str) -> str:
    return f"""WITH {MODELS},
named AS (
    SELECT *, {name} IS DISTINCT FROM lag({name}) OVER (PARTITION BY {key} ORDER BY event_ts, event_id) AS is_renamed
    FROM stg_raw_events WHERE {key} IS NOT NULL AND {name} IS NOT NULL AND event_ts IS NOT NULL),
numbered AS (
    SELECT *, sum(is_renamed::INT) OVER (PARTITION BY {key} ORDER BY event_ts, event_id)::INT AS version FROM named)
SELECT {key}, version, {name}, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY {key} ORDER BY version) AS valid_to, count(*) AS events_count,
    version = max(version) OVER (PARTITION BY {key}) AS is_current
FROM numbered GROUP BY {key}, version, {name}"""


REPO_NAME_HISTORY = _history("repo_id", "repo_source")

USER_LOGIN_HISTORY = _history("user_id", "user_login")

USER_CURRENT_PROFILE = f"""WITH {MODELS},
logins AS (
    SELECT user_id, count(DISTINCT user_login) AS login_count,
        last(user_login ORDER BY event_ts, event_id) FILTER (user_login IS NOT NULL AND event_ts IS NOT NULL) AS latest
    FROM int_events_enriched WHERE user_id IS NOT NULL GROUP BY user_id),
days AS (SELECT user_id, count(DISTINCT event_date) AS dates FROM fct_user_repo_engagement GROUP BY user_id),
repos AS (
    SELECT user_id, sum(score) AS total, count(*) AS repo_total, first(repo_id ORDER BY score DESC, repo_id) AS best
    FROM (SELECT user_id, repo_id, sum(engagement_score) AS score FROM fct_user_repo_engagement GROUP BY ALL)
    GROUP BY user_id)
SELECT user_id, latest AS current_login, login_count, coalesce(total, 0)::BIGINT AS total_score,
    coalesce(dates, 0) AS active_days, coalesce(repo_total, 0) AS repo_count, best AS top_repo_id
FROM logins LEFT JOIN days USING (user_id) LEFT JOIN repos USING (user_id)"""
