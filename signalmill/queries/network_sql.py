"""DuckDB reference SQL for the graph queries that have exact results."""

from signalmill.queries.common_sql import MODELS

_EDGES_CTE = "links AS (SELECT DISTINCT user_id, repo_id FROM reachable_fact WHERE meaningful_events_count > 0)"

REPO_AUDIENCE_OVERLAP = f"""WITH {MODELS}, {_EDGES_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS users FROM links)
SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared_users, a.users AS users_a, b.users AS users_b,
    count(*) / (a.users + b.users - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.user_id = b.user_id AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.users, b.users HAVING count(*) >= 3"""

ENGAGEMENT_COMMUNITIES = f"""WITH RECURSIVE {MODELS}, {_EDGES_CTE},
neighbours AS (SELECT DISTINCT a.repo_id, b.repo_id AS other FROM links AS a JOIN links AS b USING (user_id)),
reached AS (
    SELECT repo_id, min(user_id) AS origin FROM links GROUP BY repo_id
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (repo_id)),
repos AS (SELECT repo_id, min(origin) AS community_id FROM reached GROUP BY repo_id),
nodes AS (
    SELECT 'repo' AS node_type, repo_id AS node_id, community_id FROM repos
    UNION
    SELECT 'user', user_id, community_id FROM links JOIN repos USING (repo_id))
SELECT *, count(*) FILTER (node_type = 'user') OVER (PARTITION BY community_id) AS community_users,
    count(*) FILTER (node_type = 'repo') OVER (PARTITION BY community_id) AS community_repos
FROM nodes"""

LOOKALIKE_AUDIENCE = f"""WITH {MODELS},
scores AS (SELECT user_id, repo_id, sum(engagement_score) AS score FROM reachable_fact GROUP BY ALL HAVING score > 0),
vectors AS (
    SELECT user_id, repo_id, score / sqrt(sum(score * score) OVER (PARTITION BY user_id)) AS part,
        user_id IN (SELECT user_id FROM aud_high_intent_users) AS is_member
    FROM scores),
means AS (
    SELECT repo_id, sum(part) / (SELECT count(*) FROM aud_high_intent_users) AS mean
    FROM vectors WHERE is_member GROUP BY repo_id)
SELECT user_id, coalesce(sum(part * mean) / (SELECT sqrt(sum(mean * mean)) FROM means), 0) AS similarity,
    count(mean) AS shared_repos
FROM vectors LEFT JOIN means USING (repo_id) WHERE NOT is_member GROUP BY user_id"""
