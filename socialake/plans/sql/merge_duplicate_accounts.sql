-- Per account that shares a mailbox with a lower id: the rows of each table that referred to it.
WITH k AS (
  SELECT id, lower(regexp_replace(email, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS mailbox
  FROM app_users
), m AS (
  SELECT id AS merged_id, min(id) OVER (PARTITION BY mailbox) AS survivor_id FROM k WHERE mailbox <> ''
), merged AS (
  SELECT merged_id, survivor_id, (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-' || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(h, 18, 3) || '-' || substr(h, 21, 12)
     FROM (SELECT sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(merged_id AS VARCHAR))) AS h)) AS merged_uuid
  FROM m WHERE merged_id <> survivor_id
), moved AS (
  SELECT merged_id, 'app_users' AS table_name FROM merged
  UNION ALL SELECT merged_id, 'groups_users_user' FROM merged JOIN groups_users_user ON users_id = merged_id
  UNION ALL SELECT merged_id, 'activities' FROM merged JOIN activities ON user_id = merged_id
  UNION ALL SELECT merged_id, 'notification_states' FROM merged JOIN notification_states ON user_id = merged_id
  UNION ALL SELECT merged_id, 'relationships' FROM merged JOIN relationships ON from_user_id = merged_id OR to_user_id = merged_id
  UNION ALL SELECT merged_id, 'group_messages' FROM merged JOIN group_messages ON user_id = merged_uuid
  UNION ALL SELECT merged_id, 'user_notifications' FROM merged JOIN user_notifications ON user_id = merged_uuid
  UNION ALL SELECT merged_id, 'user_purchases' FROM merged JOIN user_purchases ON user_id = merged_uuid
  UNION ALL SELECT merged_id, 'user_session_events' FROM merged JOIN user_session_events ON user_id = merged_uuid
)
SELECT merged_id, survivor_id, table_name, count(*) AS row_count FROM moved JOIN merged USING (merged_id) GROUP BY ALL
