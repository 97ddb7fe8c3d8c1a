-- Most sessions open at one instant of each UTC date, counted at every start and every midnight.
WITH sessions AS (
WITH e AS (
  SELECT * FROM user_session_events
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IN ('START', 'END') AND event_time IS NOT NULL
), b AS (
  SELECT session_id,
         min(event_time) FILTER (WHERE event_type = 'START') AS session_start,
         max(event_time) FILTER (WHERE event_type = 'END') AS session_end
  FROM e GROUP BY session_id
), owner AS (
  SELECT e.session_id, min(e.user_id) AS user_id
  FROM e JOIN b ON e.session_id = b.session_id AND e.event_type = 'START' AND e.event_time = b.session_start
  GROUP BY e.session_id
)
SELECT b.session_id, owner.user_id, b.session_start, b.session_end,
       b.session_end - b.session_start AS duration,
       CAST(b.session_start AT TIME ZONE 'UTC' AS DATE) AS session_date
FROM b JOIN owner USING (session_id)
WHERE b.session_start IS NOT NULL AND b.session_end IS NOT NULL
), held AS (
  SELECT session_start AS s, session_end AS e FROM sessions WHERE session_end > session_start
), dates AS (
  SELECT unnest(generate_series(CAST((SELECT min(s) FROM held) AT TIME ZONE 'UTC' AS DATE), CAST((SELECT max(e) FROM held) AT TIME ZONE 'UTC' AS DATE), INTERVAL 1 DAY)) AS d
), instants AS (
  SELECT DISTINCT s AS t FROM held UNION SELECT CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' FROM dates
), open AS (
  SELECT t, count(*) AS n FROM instants JOIN held ON s <= t AND t < e GROUP BY t
)
SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS date, n AS peak_sessions, t AS peak_at FROM open
QUALIFY row_number() OVER (PARTITION BY CAST(t AT TIME ZONE 'UTC' AS DATE) ORDER BY n DESC, t) = 1
