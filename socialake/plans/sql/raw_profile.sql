-- Rows, nulls, distinct values and repeated rows for every column of the raw tables.
SELECT 'app_users' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count, count(DISTINCT id) AS distinct_count, (SELECT count(*) FROM app_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_users)) AS duplicate_rows FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'first_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE first_name IS NULL) AS null_count, count(DISTINCT first_name) AS distinct_count, (SELECT count(*) FROM app_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_users)) AS duplicate_rows FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'last_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE last_name IS NULL) AS null_count, count(DISTINCT last_name) AS distinct_count, (SELECT count(*) FROM app_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_users)) AS duplicate_rows FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE email IS NULL) AS null_count, count(DISTINCT email) AS distinct_count, (SELECT count(*) FROM app_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_users)) AS duplicate_rows FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'password' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE password IS NULL) AS null_count, count(DISTINCT password) AS distinct_count, (SELECT count(*) FROM app_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_users)) AS duplicate_rows FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(DISTINCT created_at) AS distinct_count, (SELECT count(*) FROM app_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_users)) AS duplicate_rows FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, count(DISTINCT updated_at) AS distinct_count, (SELECT count(*) FROM app_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_users)) AS duplicate_rows FROM app_users
UNION ALL SELECT 'user_groups' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count, count(DISTINCT id) AS distinct_count, (SELECT count(*) FROM user_groups) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_groups)) AS duplicate_rows FROM user_groups
UNION ALL SELECT 'user_groups' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count, count(DISTINCT name) AS distinct_count, (SELECT count(*) FROM user_groups) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_groups)) AS duplicate_rows FROM user_groups
UNION ALL SELECT 'user_groups' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE description IS NULL) AS null_count, count(DISTINCT description) AS distinct_count, (SELECT count(*) FROM user_groups) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_groups)) AS duplicate_rows FROM user_groups
UNION ALL SELECT 'user_groups' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(DISTINCT created_at) AS distinct_count, (SELECT count(*) FROM user_groups) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_groups)) AS duplicate_rows FROM user_groups
UNION ALL SELECT 'user_groups' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, count(DISTINCT updated_at) AS distinct_count, (SELECT count(*) FROM user_groups) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_groups)) AS duplicate_rows FROM user_groups
UNION ALL SELECT 'groups_users_user' AS table_name, 'groups_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE groups_id IS NULL) AS null_count, count(DISTINCT groups_id) AS distinct_count, (SELECT count(*) FROM groups_users_user) - (SELECT count(*) FROM (SELECT DISTINCT * FROM groups_users_user)) AS duplicate_rows FROM groups_users_user
UNION ALL SELECT 'groups_users_user' AS table_name, 'users_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE users_id IS NULL) AS null_count, count(DISTINCT users_id) AS distinct_count, (SELECT count(*) FROM groups_users_user) - (SELECT count(*) FROM (SELECT DISTINCT * FROM groups_users_user)) AS duplicate_rows FROM groups_users_user
UNION ALL SELECT 'activities' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count, count(DISTINCT id) AS distinct_count, (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS duplicate_rows FROM activities
UNION ALL SELECT 'activities' AS table_name, 'group_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE group_id IS NULL) AS null_count, count(DISTINCT group_id) AS distinct_count, (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS duplicate_rows FROM activities
UNION ALL SELECT 'activities' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) AS null_count, count(DISTINCT user_id) AS distinct_count, (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS duplicate_rows FROM activities
UNION ALL SELECT 'activities' AS table_name, 'activity_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE activity_type IS NULL) AS null_count, count(DISTINCT activity_type) AS distinct_count, (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS duplicate_rows FROM activities
UNION ALL SELECT 'activities' AS table_name, 'title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE title IS NULL) AS null_count, count(DISTINCT title) AS distinct_count, (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS duplicate_rows FROM activities
UNION ALL SELECT 'activities' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE description IS NULL) AS null_count, count(DISTINCT description) AS distinct_count, (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS duplicate_rows FROM activities
UNION ALL SELECT 'activities' AS table_name, 'location' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE location IS NULL) AS null_count, count(DISTINCT location) AS distinct_count, (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS duplicate_rows FROM activities
UNION ALL SELECT 'activities' AS table_name, 'scheduled_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE scheduled_at IS NULL) AS null_count, count(DISTINCT scheduled_at) AS distinct_count, (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS duplicate_rows FROM activities
UNION ALL SELECT 'activities' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count, count(DISTINCT status) AS distinct_count, (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS duplicate_rows FROM activities
UNION ALL SELECT 'activities' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(DISTINCT created_at) AS distinct_count, (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS duplicate_rows FROM activities
UNION ALL SELECT 'notification_states' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count, count(DISTINCT id) AS distinct_count, (SELECT count(*) FROM notification_states) - (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_states)) AS duplicate_rows FROM notification_states
UNION ALL SELECT 'notification_states' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) AS null_count, count(DISTINCT user_id) AS distinct_count, (SELECT count(*) FROM notification_states) - (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_states)) AS duplicate_rows FROM notification_states
UNION ALL SELECT 'notification_states' AS table_name, 'notification_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE notification_id IS NULL) AS null_count, count(DISTINCT notification_id) AS distinct_count, (SELECT count(*) FROM notification_states) - (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_states)) AS duplicate_rows FROM notification_states
UNION ALL SELECT 'notification_states' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count, count(DISTINCT status) AS distinct_count, (SELECT count(*) FROM notification_states) - (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_states)) AS duplicate_rows FROM notification_states
UNION ALL SELECT 'notification_states' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, count(DISTINCT updated_at) AS distinct_count, (SELECT count(*) FROM notification_states) - (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_states)) AS duplicate_rows FROM notification_states
UNION ALL SELECT 'user_notifications' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) AS null_count, count(DISTINCT user_id) AS distinct_count, (SELECT count(*) FROM user_notifications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_notifications)) AS duplicate_rows FROM user_notifications
UNION ALL SELECT 'user_notifications' AS table_name, 'notification_time' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE notification_time IS NULL) AS null_count, count(DISTINCT notification_time) AS distinct_count, (SELECT count(*) FROM user_notifications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_notifications)) AS duplicate_rows FROM user_notifications
UNION ALL SELECT 'user_notifications' AS table_name, 'notification_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE notification_id IS NULL) AS null_count, count(DISTINCT notification_id) AS distinct_count, (SELECT count(*) FROM user_notifications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_notifications)) AS duplicate_rows FROM user_notifications
UNION ALL SELECT 'user_notifications' AS table_name, 'content' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE content IS NULL) AS null_count, count(DISTINCT content) AS distinct_count, (SELECT count(*) FROM user_notifications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_notifications)) AS duplicate_rows FROM user_notifications
UNION ALL SELECT 'user_notifications' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE state IS NULL) AS null_count, count(DISTINCT state) AS distinct_count, (SELECT count(*) FROM user_notifications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_notifications)) AS duplicate_rows FROM user_notifications
UNION ALL SELECT 'user_notifications' AS table_name, 'modified_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE modified_at IS NULL) AS null_count, count(DISTINCT modified_at) AS distinct_count, (SELECT count(*) FROM user_notifications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_notifications)) AS duplicate_rows FROM user_notifications
UNION ALL SELECT 'group_messages' AS table_name, 'group_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE group_id IS NULL) AS null_count, count(DISTINCT group_id) AS distinct_count, (SELECT count(*) FROM group_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM group_messages)) AS duplicate_rows FROM group_messages
UNION ALL SELECT 'group_messages' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(DISTINCT created_at) AS distinct_count, (SELECT count(*) FROM group_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM group_messages)) AS duplicate_rows FROM group_messages
UNION ALL SELECT 'group_messages' AS table_name, 'message_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE message_id IS NULL) AS null_count, count(DISTINCT message_id) AS distinct_count, (SELECT count(*) FROM group_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM group_messages)) AS duplicate_rows FROM group_messages
UNION ALL SELECT 'group_messages' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) AS null_count, count(DISTINCT user_id) AS distinct_count, (SELECT count(*) FROM group_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM group_messages)) AS duplicate_rows FROM group_messages
UNION ALL SELECT 'group_messages' AS table_name, 'content' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE content IS NULL) AS null_count, count(DISTINCT content) AS distinct_count, (SELECT count(*) FROM group_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM group_messages)) AS duplicate_rows FROM group_messages
UNION ALL SELECT 'user_purchases' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) AS null_count, count(DISTINCT user_id) AS distinct_count, (SELECT count(*) FROM user_purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_purchases)) AS duplicate_rows FROM user_purchases
UNION ALL SELECT 'user_purchases' AS table_name, 'purchase_time' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE purchase_time IS NULL) AS null_count, count(DISTINCT purchase_time) AS distinct_count, (SELECT count(*) FROM user_purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_purchases)) AS duplicate_rows FROM user_purchases
UNION ALL SELECT 'user_purchases' AS table_name, 'purchase_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE purchase_id IS NULL) AS null_count, count(DISTINCT purchase_id) AS distinct_count, (SELECT count(*) FROM user_purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_purchases)) AS duplicate_rows FROM user_purchases
UNION ALL SELECT 'user_purchases' AS table_name, 'product_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_type IS NULL) AS null_count, count(DISTINCT product_type) AS distinct_count, (SELECT count(*) FROM user_purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_purchases)) AS duplicate_rows FROM user_purchases
UNION ALL SELECT 'user_purchases' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS null_count, count(DISTINCT amount) FILTER (WHERE NOT isnan(amount)) AS distinct_count, (SELECT count(*) FROM user_purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_purchases)) AS duplicate_rows FROM user_purchases
UNION ALL SELECT 'user_purchases' AS table_name, 'currency' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE currency IS NULL) AS null_count, count(DISTINCT currency) AS distinct_count, (SELECT count(*) FROM user_purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_purchases)) AS duplicate_rows FROM user_purchases
UNION ALL SELECT 'user_session_events' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) AS null_count, count(DISTINCT user_id) AS distinct_count, (SELECT count(*) FROM user_session_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_session_events)) AS duplicate_rows FROM user_session_events
UNION ALL SELECT 'user_session_events' AS table_name, 'event_time' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE event_time IS NULL) AS null_count, count(DISTINCT event_time) AS distinct_count, (SELECT count(*) FROM user_session_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_session_events)) AS duplicate_rows FROM user_session_events
UNION ALL SELECT 'user_session_events' AS table_name, 'session_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE session_id IS NULL) AS null_count, count(DISTINCT session_id) AS distinct_count, (SELECT count(*) FROM user_session_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_session_events)) AS duplicate_rows FROM user_session_events
UNION ALL SELECT 'user_session_events' AS table_name, 'event_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE event_type IS NULL) AS null_count, count(DISTINCT event_type) AS distinct_count, (SELECT count(*) FROM user_session_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_session_events)) AS duplicate_rows FROM user_session_events
UNION ALL SELECT 'relationships' AS table_name, 'from_user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE from_user_id IS NULL) AS null_count, count(DISTINCT from_user_id) AS distinct_count, (SELECT count(*) FROM relationships) - (SELECT count(*) FROM (SELECT DISTINCT * FROM relationships)) AS duplicate_rows FROM relationships
UNION ALL SELECT 'relationships' AS table_name, 'to_user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE to_user_id IS NULL) AS null_count, count(DISTINCT to_user_id) AS distinct_count, (SELECT count(*) FROM relationships) - (SELECT count(*) FROM (SELECT DISTINCT * FROM relationships)) AS duplicate_rows FROM relationships
UNION ALL SELECT 'relationships' AS table_name, 'relationship_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE relationship_type IS NULL) AS null_count, count(DISTINCT relationship_type) AS distinct_count, (SELECT count(*) FROM relationships) - (SELECT count(*) FROM (SELECT DISTINCT * FROM relationships)) AS duplicate_rows FROM relationships
UNION ALL SELECT 'relationships' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(DISTINCT created_at) AS distinct_count, (SELECT count(*) FROM relationships) - (SELECT count(*) FROM (SELECT DISTINCT * FROM relationships)) AS duplicate_rows FROM relationships
UNION ALL SELECT 'cache_ops' AS table_name, 'seq' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE seq IS NULL) AS null_count, count(DISTINCT seq) AS distinct_count, (SELECT count(*) FROM cache_ops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cache_ops)) AS duplicate_rows FROM cache_ops
UNION ALL SELECT 'cache_ops' AS table_name, 'ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ts IS NULL) AS null_count, count(DISTINCT ts) AS distinct_count, (SELECT count(*) FROM cache_ops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cache_ops)) AS duplicate_rows FROM cache_ops
UNION ALL SELECT 'cache_ops' AS table_name, 'op' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE op IS NULL) AS null_count, count(DISTINCT op) AS distinct_count, (SELECT count(*) FROM cache_ops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cache_ops)) AS duplicate_rows FROM cache_ops
UNION ALL SELECT 'cache_ops' AS table_name, 'key' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE key IS NULL) AS null_count, count(DISTINCT key) AS distinct_count, (SELECT count(*) FROM cache_ops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cache_ops)) AS duplicate_rows FROM cache_ops
UNION ALL SELECT 'cache_ops' AS table_name, 'value' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE value IS NULL) AS null_count, count(DISTINCT value) AS distinct_count, (SELECT count(*) FROM cache_ops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cache_ops)) AS duplicate_rows FROM cache_ops
UNION ALL SELECT 'cache_ops' AS table_name, 'ttl_seconds' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ttl_seconds IS NULL) AS null_count, count(DISTINCT ttl_seconds) AS distinct_count, (SELECT count(*) FROM cache_ops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cache_ops)) AS duplicate_rows FROM cache_ops
UNION ALL SELECT 'file_uploads' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count, count(DISTINCT name) AS distinct_count, (SELECT count(*) FROM file_uploads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM file_uploads)) AS duplicate_rows FROM file_uploads
UNION ALL SELECT 'file_uploads' AS table_name, 'content' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE content IS NULL) AS null_count, count(DISTINCT content) AS distinct_count, (SELECT count(*) FROM file_uploads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM file_uploads)) AS duplicate_rows FROM file_uploads
UNION ALL SELECT 'file_uploads' AS table_name, 'modified_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE modified_at IS NULL) AS null_count, count(DISTINCT modified_at) AS distinct_count, (SELECT count(*) FROM file_uploads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM file_uploads)) AS duplicate_rows FROM file_uploads
