-- Click rate by the number of the user's notifications sent in the 24 hours before each one (10 or more together).
WITH s AS (
  SELECT notification_id, arg_min(user_id, (notification_time, user_id)) AS user_id, min(notification_time) AS t,
         max(CASE WHEN state = 'CLICKED' THEN 1 ELSE 0 END) AS clicked
  FROM user_notifications WHERE notification_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
), r AS (
  SELECT a.notification_id, any_value(a.clicked) AS clicked,
         count(b.notification_id) AS recent
  FROM s a LEFT JOIN s b ON a.user_id = b.user_id AND b.t < a.t AND b.t >= a.t - INTERVAL 24 HOUR
  GROUP BY a.notification_id
)
SELECT CAST(least(recent, 10) AS INTEGER) AS recent_notifications, count(*) AS notifications, CAST(sum(clicked) AS BIGINT) AS clicked,
       CAST(sum(clicked) AS DOUBLE) / count(*) AS click_rate
FROM r GROUP BY 1
