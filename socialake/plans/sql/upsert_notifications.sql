-- The last version of each notification by modified_at (null earliest).
SELECT user_id, notification_time, notification_id, content, state, modified_at FROM user_notifications
QUALIFY row_number() OVER (PARTITION BY notification_id ORDER BY modified_at DESC NULLS LAST, state DESC, content DESC) = 1
