-- Session starts, messages and purchases per UTC hour of day, all 24 hours.
WITH h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
s AS (SELECT CAST(date_part('hour', event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n
      FROM user_session_events WHERE event_type = 'START' AND event_time IS NOT NULL GROUP BY 1),
m AS (SELECT CAST(date_part('hour', created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n
      FROM group_messages WHERE created_at IS NOT NULL GROUP BY 1),
p AS (SELECT CAST(date_part('hour', purchase_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n
      FROM user_purchases WHERE purchase_time IS NOT NULL GROUP BY 1)
SELECT h.hour, coalesce(s.n, 0) AS session_starts, coalesce(m.n, 0) AS messages, coalesce(p.n, 0) AS purchases
FROM h LEFT JOIN s USING (hour) LEFT JOIN m USING (hour) LEFT JOIN p USING (hour)
