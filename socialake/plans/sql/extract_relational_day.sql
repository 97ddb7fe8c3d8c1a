-- Rows of each relational table selected for 2024-04-15.
SELECT 'app_users' AS table_name, DATE '2024-04-15' AS ds, count(*) AS row_count FROM (SELECT * FROM app_users WHERE created_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-16 00:00:00+00')
UNION ALL SELECT 'user_groups' AS table_name, DATE '2024-04-15' AS ds, count(*) AS row_count FROM (SELECT * FROM user_groups WHERE created_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-16 00:00:00+00')
UNION ALL SELECT 'groups_users_user' AS table_name, DATE '2024-04-15' AS ds, count(*) AS row_count FROM (SELECT * FROM groups_users_user)
UNION ALL SELECT 'activities' AS table_name, DATE '2024-04-15' AS ds, count(*) AS row_count FROM (SELECT * FROM activities WHERE created_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-16 00:00:00+00')
UNION ALL SELECT 'notification_states' AS table_name, DATE '2024-04-15' AS ds, count(*) AS row_count FROM (SELECT * FROM notification_states WHERE updated_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND updated_at < TIMESTAMPTZ '2024-04-16 00:00:00+00')
