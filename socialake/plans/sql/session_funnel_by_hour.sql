-- Per UTC start hour: sessions and the shares that ended within 5, 15 and 60 minutes.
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
), s AS (
  SELECT CAST(date_part('hour', b.session_start AT TIME ZONE 'UTC') AS INTEGER) AS hour, epoch_us(b.session_end) - epoch_us(b.session_start) AS us
  FROM b JOIN owner USING (session_id) WHERE b.session_start IS NOT NULL AND b.session_end IS NOT NULL
)
SELECT hour, count(*) AS sessions,
       count(*) FILTER (WHERE us BETWEEN 0 AND 300000000) / count(*)::DOUBLE AS within_5m,
       count(*) FILTER (WHERE us BETWEEN 0 AND 900000000) / count(*)::DOUBLE AS within_15m,
       count(*) FILTER (WHERE us BETWEEN 0 AND 3600000000) / count(*)::DOUBLE AS within_60m
FROM s GROUP BY hour
