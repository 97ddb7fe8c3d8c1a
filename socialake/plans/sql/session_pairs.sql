-- Sessions with a START and an END: earliest START (lowest user on ties), latest END.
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
