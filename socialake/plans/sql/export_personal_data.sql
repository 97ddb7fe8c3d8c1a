-- Rows that each account has in every user data table.
WITH accounts AS (SELECT id, substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),21,12) AS uid FROM app_users)
SELECT accounts.id, 'app_users' AS table_name, count(*) AS row_count FROM app_users t JOIN accounts ON t.id = accounts.id GROUP BY 1
UNION ALL SELECT accounts.id, 'groups_users_user' AS table_name, count(*) AS row_count FROM groups_users_user t JOIN accounts ON t.users_id = accounts.id GROUP BY 1
UNION ALL SELECT accounts.id, 'activities' AS table_name, count(*) AS row_count FROM activities t JOIN accounts ON t.user_id = accounts.id GROUP BY 1
UNION ALL SELECT accounts.id, 'notification_states' AS table_name, count(*) AS row_count FROM notification_states t JOIN accounts ON t.user_id = accounts.id GROUP BY 1
UNION ALL SELECT accounts.id, 'relationships', count(*) FROM relationships t JOIN accounts ON accounts.id IN (t.from_user_id, t.to_user_id) GROUP BY 1
UNION ALL SELECT accounts.id, 'group_messages', count(*) FROM group_messages t JOIN accounts ON t.user_id = accounts.uid GROUP BY 1
UNION ALL SELECT accounts.id, 'user_notifications', count(*) FROM user_notifications t JOIN accounts ON t.user_id = accounts.uid GROUP BY 1
UNION ALL SELECT accounts.id, 'user_purchases', count(*) FROM user_purchases t JOIN accounts ON t.user_id = accounts.uid GROUP BY 1
UNION ALL SELECT accounts.id, 'user_session_events', count(*) FROM user_session_events t JOIN accounts ON t.user_id = accounts.uid GROUP BY 1
