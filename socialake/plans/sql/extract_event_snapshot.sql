-- Full row count of each event table, snapshotted for 2024-04-30.
SELECT 'user_notifications' AS table_name, DATE '2024-04-30' AS ds, count(*) AS row_count FROM user_notifications
UNION ALL SELECT 'group_messages' AS table_name, DATE '2024-04-30' AS ds, count(*) AS row_count FROM group_messages
UNION ALL SELECT 'user_purchases' AS table_name, DATE '2024-04-30' AS ds, count(*) AS row_count FROM user_purchases
UNION ALL SELECT 'user_session_events' AS table_name, DATE '2024-04-30' AS ds, count(*) AS row_count FROM user_session_events
