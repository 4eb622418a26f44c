"""Expected results of the campaign queries, as DuckDB SQL."""

from signalmill.queries.common_sql import MODELS, models

_FOLLOWUP_RAW = (
    "SELECT * REPLACE (loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM followup_events"
)

_INPUTS = f"""followup AS MATERIALIZED (WITH {models(_FOLLOWUP_RAW)} FROM int_events_enriched),
sends AS (
    SELECT campaign, user_id, arm, sent_at AT TIME ZONE 'UTC' AS sent_at FROM campaign_sends
    WHERE COLUMNS(*) IS NOT NULL AND arm IN ('control', 'treatment'))"""

CAMPAIGN_LIFT = f"""WITH {_INPUTS},
totals AS (WITH {MODELS} FROM window_totals),
participants AS (
    SELECT campaign, user_id, any_value(arm) AS arm, min(sent_at) AS started
    FROM sends GROUP BY campaign, user_id HAVING count(DISTINCT sends.arm) = 1),
outcomes AS (
    SELECT campaign, participants.user_id, arm, coalesce(sum(action_weight), 0) AS score,
        coalesce(max(is_meaningful_action::INT), 0) AS engaged
    FROM participants LEFT JOIN followup ON followup.user_id = participants.user_id
        AND event_ts >= started AND event_ts < started + INTERVAL 14 DAY
    GROUP BY ALL),
banded AS (
    SELECT *, unnest(['all', CASE WHEN score_last_n_days >= 50 THEN 'high'
        WHEN score_last_n_days >= 20 THEN 'mid' ELSE 'low' END]) AS score_band
    FROM outcomes LEFT JOIN totals USING (user_id)),
measured AS (
    SELECT *, if(arm = 'treatment', value, NULL) AS treated, if(arm = 'control', value, NULL) AS held_back
    FROM (SELECT *, 'score' AS measure, score AS value FROM banded UNION ALL SELECT *, 'engaged', engaged FROM banded))
SELECT campaign, score_band, measure, count(treated) AS treatment_users, count(held_back) AS control_users,
    avg(treated) AS treatment_mean, avg(held_back) AS control_mean, treatment_mean - control_mean AS lift,
    sqrt(var_samp(treated) / treatment_users + var_samp(held_back) / control_users) AS std_error,
    lift - 1.96 * std_error AS ci_low, lift + 1.96 * std_error AS ci_high
FROM measured GROUP BY campaign, score_band, measure"""

CAMPAIGN_ATTRIBUTION = f"""WITH {_INPUTS},
credited AS (
    SELECT event_id, event_date, followup.user_id, action_weight,
        first(campaign ORDER BY sent_at DESC, campaign) AS last_campaign, count(DISTINCT campaign) AS campaigns
    FROM followup LEFT JOIN (FROM sends WHERE arm = 'treatment') AS messages ON messages.user_id = followup.user_id
        AND sent_at <= event_ts AND event_ts < sent_at + INTERVAL 14 DAY
    WHERE is_meaningful_action AND followup.user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL)
SELECT last_campaign AS campaign, event_date, count(*) AS events, count(DISTINCT user_id) AS users,
    sum(action_weight)::BIGINT AS engagement_score, count(*) FILTER (campaigns > 1) AS contested_events
FROM credited GROUP BY ALL"""
