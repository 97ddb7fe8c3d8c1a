-- Notifications with keys, content and one of the three kept states.
SELECT * FROM user_notifications
WHERE user_id IS NOT NULL AND notification_id IS NOT NULL AND content IS NOT NULL
  AND state IN ('SEEN', 'DELETED', 'CLICKED')
