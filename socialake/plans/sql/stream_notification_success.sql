-- Cleaned notification rows and clicks per content and UTC day.
SELECT content, CAST(notification_time AT TIME ZONE 'UTC' AS DATE) AS notif_date,
       count(*) AS notifications, count(*) FILTER (WHERE state = 'CLICKED') AS clicked
FROM user_notifications
WHERE user_id IS NOT NULL AND notification_id IS NOT NULL AND content IS NOT NULL AND state IN ('SEEN', 'DELETED', 'CLICKED')
GROUP BY 1, 2
