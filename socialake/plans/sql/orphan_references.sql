-- Per checked reference column: non-null rows and rows that match no existing entity.
WITH users AS (SELECT DISTINCT id AS ref FROM app_users),
uu AS (SELECT DISTINCT substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),21,12) AS ref FROM app_users),
grp AS (SELECT DISTINCT id AS ref FROM user_groups),
gu AS (SELECT DISTINCT substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),21,12) AS ref FROM user_groups),
nids AS (SELECT DISTINCT notification_id AS ref FROM user_notifications WHERE notification_id IS NOT NULL),
checks AS (
  SELECT 'groups_users_user' AS t, 'users_id' AS c, users_id AS v, users_id IN (SELECT ref FROM users) AS hit FROM groups_users_user
  UNION ALL SELECT 'activities', 'user_id', user_id, user_id IN (SELECT ref FROM users) FROM activities
  UNION ALL SELECT 'notification_states', 'user_id', user_id, user_id IN (SELECT ref FROM users) FROM notification_states
  UNION ALL SELECT 'relationships', 'from_user_id', from_user_id, from_user_id IN (SELECT ref FROM users) FROM relationships
  UNION ALL SELECT 'relationships', 'to_user_id', to_user_id, to_user_id IN (SELECT ref FROM users) FROM relationships
  UNION ALL SELECT 'user_notifications', 'user_id', 0, user_id IN (SELECT ref FROM uu) FROM user_notifications WHERE user_id IS NOT NULL
  UNION ALL SELECT 'group_messages', 'user_id', 0, user_id IN (SELECT ref FROM uu) FROM group_messages WHERE user_id IS NOT NULL
  UNION ALL SELECT 'user_purchases', 'user_id', 0, user_id IN (SELECT ref FROM uu) FROM user_purchases WHERE user_id IS NOT NULL
  UNION ALL SELECT 'user_session_events', 'user_id', 0, user_id IN (SELECT ref FROM uu) FROM user_session_events WHERE user_id IS NOT NULL
  UNION ALL SELECT 'groups_users_user', 'groups_id', groups_id, groups_id IN (SELECT ref FROM grp) FROM groups_users_user
  UNION ALL SELECT 'activities', 'group_id', group_id, group_id IN (SELECT ref FROM grp) FROM activities
  UNION ALL SELECT 'group_messages', 'group_id', 0, group_id IN (SELECT ref FROM gu) FROM group_messages WHERE group_id IS NOT NULL
  UNION ALL SELECT 'notification_states', 'notification_id', notification_id,
                   (substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),21,12)) IN (SELECT ref FROM nids) FROM notification_states
)
SELECT t AS table_name, c AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE NOT hit) AS orphan_rows
FROM checks WHERE v IS NOT NULL GROUP BY 1, 2
