-- Per content: mean next-day session minutes of users who clicked and of users who only saw it.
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
), pairs AS (
  SELECT b.session_id, owner.user_id, b.session_start, b.session_end,
       b.session_end - b.session_start AS duration,
       CAST(b.session_start AT TIME ZONE 'UTC' AS DATE) AS session_date
FROM b JOIN owner USING (session_id)
WHERE b.session_start IS NOT NULL AND b.session_end IS NOT NULL
), spent AS (
  SELECT user_id, session_date, sum(epoch_us(session_end) - epoch_us(session_start)) / 60000000.0 AS minutes FROM pairs GROUP BY ALL
), reached AS (
  SELECT content, user_id, CAST(notification_time AT TIME ZONE 'UTC' AS DATE) AS day, bool_or(state = 'CLICKED') AS hit
  FROM user_notifications
  WHERE user_id IS NOT NULL AND notification_id IS NOT NULL AND content IS NOT NULL
  AND state IN ('SEEN', 'DELETED', 'CLICKED') AND state <> 'DELETED' GROUP BY ALL
), timed AS (
  SELECT content, hit, coalesce(minutes, 0) AS minutes
  FROM reached LEFT JOIN spent ON spent.user_id = reached.user_id AND session_date = day + 1
)
SELECT content, count(*) FILTER (WHERE hit) AS clicked, count(*) FILTER (WHERE NOT hit) AS seen,
       CAST(avg(minutes) FILTER (WHERE hit) AS DOUBLE) AS clicked_minutes, CAST(avg(minutes) FILTER (WHERE NOT hit) AS DOUBLE) AS seen_minutes,
       CAST(avg(minutes) FILTER (WHERE hit) - avg(minutes) FILTER (WHERE NOT hit) AS DOUBLE) AS lift_minutes
FROM timed GROUP BY content
