-- Daily active users over users active in the trailing 30 days, per UTC date.
WITH d AS (
  SELECT DISTINCT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM user_session_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), dau AS (SELECT day AS date, count(*) AS dau FROM d GROUP BY 1),
t AS (
  SELECT dau.date, count(DISTINCT d.user_id) AS trailing_users
  FROM dau JOIN d ON d.day BETWEEN dau.date - INTERVAL 29 DAY AND dau.date GROUP BY 1
)
SELECT dau.date, dau.dau, t.trailing_users, CAST(dau.dau AS DOUBLE) / t.trailing_users AS stickiness FROM dau JOIN t USING (date)
