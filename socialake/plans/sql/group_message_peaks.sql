-- Each group's busiest UTC hour (earliest on ties) and its message count.
WITH h AS (
  SELECT group_id, date_trunc('hour', created_at AT TIME ZONE 'UTC') AS peak_hour, count(*) AS messages
  FROM group_messages WHERE group_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
)
SELECT group_id, peak_hour, messages FROM h
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY messages DESC, peak_hour) = 1
