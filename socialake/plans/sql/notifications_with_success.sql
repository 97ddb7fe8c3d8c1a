-- Notifications with read receipts attached and a success flag.
WITH n AS (
  SELECT * FROM user_notifications
  WHERE user_id IS NOT NULL AND notification_id IS NOT NULL AND content IS NOT NULL AND state IN ('SEEN', 'DELETED', 'CLICKED')
), st AS (
  SELECT substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),21,12) AS su, substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),21,12) AS sn, status
  FROM notification_states WHERE user_id IS NOT NULL AND status IS NOT NULL
), flagged AS (
  SELECT n.user_id, n.notification_id, n.content AS content_notif, n.notification_time AS notif_ts,
         CAST(n.notification_time AT TIME ZONE 'UTC' AS DATE) AS notif_date,
         (n.state = 'CLICKED' OR coalesce(lower(st.status) = 'read', false)) AS is_success
  FROM n LEFT JOIN st ON n.user_id = st.su AND n.notification_id = st.sn
)
SELECT * FROM flagged
