-- Rows selected for 2024-04-15 and rows kept by cleaning, per relational table.
SELECT 'app_users' AS table_name, (SELECT count(*) FROM (SELECT * FROM app_users WHERE created_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-16 00:00:00+00')) AS rows_in, (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM (SELECT * FROM app_users WHERE created_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-16 00:00:00+00') WHERE email IS NOT NULL QUALIFY row_number() OVER (PARTITION BY email ORDER BY id) = 1) WHERE created_at IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00')) AS rows_out
UNION ALL SELECT 'user_groups' AS table_name, (SELECT count(*) FROM (SELECT * FROM user_groups WHERE created_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-16 00:00:00+00')) AS rows_in, (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM (SELECT * FROM user_groups WHERE created_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-16 00:00:00+00') WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1) WHERE created_at IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00')) AS rows_out
UNION ALL SELECT 'groups_users_user' AS table_name, (SELECT count(*) FROM (SELECT * FROM groups_users_user)) AS rows_in, (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM groups_users_user) WHERE groups_id IS NOT NULL AND users_id IS NOT NULL)) AS rows_out
UNION ALL SELECT 'activities' AS table_name, (SELECT count(*) FROM (SELECT * FROM activities WHERE created_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-16 00:00:00+00')) AS rows_in, (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM activities WHERE created_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-16 00:00:00+00') WHERE title IS NOT NULL AND scheduled_at IS NOT NULL AND scheduled_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00')) AS rows_out
UNION ALL SELECT 'notification_states' AS table_name, (SELECT count(*) FROM (SELECT * FROM notification_states WHERE updated_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND updated_at < TIMESTAMPTZ '2024-04-16 00:00:00+00')) AS rows_in, (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM notification_states WHERE updated_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND updated_at < TIMESTAMPTZ '2024-04-16 00:00:00+00') WHERE user_id IS NOT NULL AND status IS NOT NULL)) AS rows_out
