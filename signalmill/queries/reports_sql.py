"""DuckDB reference SQL for the reports that have exact results."""

from signalmill.queries.common_sql import IS_SUPPRESSED, MODELS

DAILY_EVENT_TOTALS = f"""WITH {MODELS}
SELECT event_date, sum(events_count)::BIGINT AS total_events
FROM fct_user_repo_engagement GROUP BY ALL ORDER BY event_date DESC LIMIT 30"""

TOP_USERS_BY_SCORE = f"""WITH {MODELS}
SELECT user_id, user_login, sum(engagement_score)::BIGINT AS total_score
FROM fct_user_repo_engagement JOIN dim_users USING (user_id) GROUP BY ALL ORDER BY total_score DESC, user_id LIMIT 10"""

TOP_REPOS_BY_EVENTS = f"""WITH {MODELS}
SELECT repo_source, sum(events_count)::BIGINT AS total_events
FROM fct_user_repo_engagement JOIN dim_repos USING (repo_id)
GROUP BY ALL ORDER BY total_events DESC, repo_source LIMIT 10"""

TOP_USERS_PER_REPO = f"""WITH {MODELS},
scores AS (
    SELECT repo_id, user_id, sum(engagement_score)::BIGINT AS total_score FROM reachable_fact
    GROUP BY ALL HAVING total_score > 0)
SELECT repo_id, row_number() OVER (PARTITION BY repo_id ORDER BY total_score DESC, user_id)::INT AS place,
    user_id, user_login, total_score, total_score / sum(total_score) OVER (PARTITION BY repo_id) AS score_share
FROM scores JOIN dim_users USING (user_id) QUALIFY place <= 3"""

ROLLING_ACTIVE_USERS = f"""WITH {MODELS},
calendar AS (SELECT DATE '2025-01-01' + unnest(range(91))::INT AS report_date),
activity AS (SELECT user_id, event_date, min(event_date) OVER (PARTITION BY user_id) AS first_date FROM reachable_fact)
SELECT report_date, count(DISTINCT user_id) FILTER (event_date = report_date) AS users_1d,
    count(DISTINCT user_id) FILTER (event_date > report_date - 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
    count(DISTINCT user_id) FILTER (first_date = report_date) AS new_users,
    users_1d / nullif(users_30d, 0) AS stickiness
FROM calendar LEFT JOIN activity ON event_date BETWEEN report_date - 29 AND report_date GROUP BY report_date"""

COHORT_RETENTION = f"""WITH {MODELS},
weeks AS (
    SELECT user_id, is_meaningful_action, date_trunc('week', event_ts)::DATE AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM int_events_enriched WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND NOT {IS_SUPPRESSED}),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, cohort_size, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (is_meaningful_action) AS meaningful_users, active_users / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, monday, cohort_size"""

CONTRIBUTION_FUNNEL = f"""WITH {MODELS},
dated AS (
    FROM int_events_enriched
    WHERE user_id IS NOT NULL AND repo_id IS NOT NULL AND event_ts IS NOT NULL AND NOT {IS_SUPPRESSED}),
one AS (SELECT user_id, repo_id, min(event_ts) AS watched FROM dated WHERE event_type = 'WATCHEVENT' GROUP BY ALL),
two AS (
    SELECT user_id, repo_id, min(event_ts) AS discussed FROM one JOIN dated USING (user_id, repo_id)
    WHERE event_type IN ('ISSUESEVENT', 'ISSUECOMMENTEVENT') AND event_ts > watched GROUP BY ALL),
three AS (
    SELECT user_id, repo_id, min(event_ts) AS contributed FROM two JOIN dated USING (user_id, repo_id)
    WHERE event_type = 'PULLREQUESTEVENT' AND event_ts > discussed GROUP BY ALL)
SELECT repo_id, count(*) AS watchers, count(discussed) AS discussers, count(contributed) AS contributors,
    avg(date_diff('second', watched, contributed)) AS mean_seconds_to_contribute
FROM one LEFT JOIN two USING (user_id, repo_id) LEFT JOIN three USING (user_id, repo_id) GROUP BY repo_id"""

USER_SESSIONS = f"""WITH {MODELS},
flagged AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS resumes
    FROM int_events_enriched WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no FROM flagged)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events_count,
    count(DISTINCT repo_id) AS repo_count, sum(action_weight)::BIGINT AS engagement_score
FROM numbered GROUP BY user_id, session_no"""
