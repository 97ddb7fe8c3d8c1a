-- Per content: distinct notifications, and those seen, clicked and deleted in any version.
SELECT content,
       count(DISTINCT notification_id) AS notifications,
       count(DISTINCT notification_id) FILTER (WHERE state IN ('SEEN', 'CLICKED')) AS seen,
       count(DISTINCT notification_id) FILTER (WHERE state = 'CLICKED') AS clicked,
       count(DISTINCT notification_id) FILTER (WHERE state = 'DELETED') AS deleted,
       CAST(count(DISTINCT notification_id) FILTER (WHERE state = 'CLICKED') AS DOUBLE) / count(DISTINCT notification_id) AS click_rate
FROM user_notifications
WHERE content IS NOT NULL AND notification_id IS NOT NULL
GROUP BY content
