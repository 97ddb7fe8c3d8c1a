-- Distinct sessions and first-to-last event span per user and UTC day.
SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(count(DISTINCT session_id) AS INTEGER) AS total_nbr_connexion,
       max(event_time) - min(event_time) AS total_spend_time
FROM user_session_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IN ('START', 'END') AND event_time IS NOT NULL
GROUP BY 1, 2
