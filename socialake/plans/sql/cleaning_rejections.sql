-- Rows removed by each cleaning, by the first rule that removes them.
WITH r AS (
SELECT 'app_users' AS table_name, CASE WHEN email IS NULL THEN 'missing_required'
  WHEN id <> min(id) OVER (PARTITION BY email) THEN 'duplicate_key'
  WHEN created_at IS NULL OR created_at > TIMESTAMPTZ '2024-05-01 00:00:00+00' THEN 'bad_date' END AS reason FROM app_users
UNION ALL
SELECT 'user_groups' AS table_name, CASE WHEN name IS NULL THEN 'missing_required'
  WHEN id <> min(id) OVER (PARTITION BY name) THEN 'duplicate_key'
  WHEN created_at IS NULL OR created_at > TIMESTAMPTZ '2024-05-01 00:00:00+00' THEN 'bad_date' END AS reason FROM user_groups
UNION ALL
SELECT 'groups_users_user' AS table_name, CASE WHEN groups_id IS NULL OR users_id IS NULL THEN 'missing_required' END AS reason FROM groups_users_user
UNION ALL
SELECT 'activities' AS table_name, CASE WHEN title IS NULL OR scheduled_at IS NULL THEN 'missing_required' WHEN scheduled_at > TIMESTAMPTZ '2024-05-01 00:00:00+00' THEN 'bad_date' END AS reason FROM activities
UNION ALL
SELECT 'notification_states' AS table_name, CASE WHEN user_id IS NULL OR status IS NULL THEN 'missing_required' END AS reason FROM notification_states
UNION ALL
SELECT 'group_messages' AS table_name, CASE WHEN group_id IS NULL OR user_id IS NULL OR message_id IS NULL OR content IS NULL THEN 'missing_required' WHEN NOT regexp_matches(content, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN 'blank_content' END AS reason FROM group_messages
UNION ALL
SELECT 'user_notifications' AS table_name, CASE WHEN user_id IS NULL OR notification_id IS NULL OR content IS NULL OR state IS NULL THEN 'missing_required' WHEN state NOT IN ('SEEN', 'DELETED', 'CLICKED') THEN 'value_not_allowed' END AS reason FROM user_notifications
UNION ALL
SELECT 'user_purchases' AS table_name, CASE WHEN user_id IS NULL OR purchase_id IS NULL OR product_type IS NULL OR amount IS NULL OR isnan(amount) THEN 'missing_required' END AS reason FROM user_purchases
UNION ALL
SELECT 'user_session_events' AS table_name, CASE WHEN user_id IS NULL OR session_id IS NULL OR event_type IS NULL THEN 'missing_required' WHEN event_type NOT IN ('START', 'END') THEN 'value_not_allowed' END AS reason FROM user_session_events
)
SELECT table_name, reason, count(*) AS rows_removed FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
