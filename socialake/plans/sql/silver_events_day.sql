-- Rows of each event snapshot and rows kept by cleaning.
SELECT 'user_notifications' AS table_name, (SELECT count(*) FROM user_notifications) AS rows_in, (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM user_notifications) WHERE user_id IS NOT NULL AND notification_id IS NOT NULL AND content IS NOT NULL AND state IN ('SEEN', 'DELETED', 'CLICKED'))) AS rows_out
UNION ALL SELECT 'group_messages' AS table_name, (SELECT count(*) FROM group_messages) AS rows_in, (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM group_messages) WHERE group_id IS NOT NULL AND user_id IS NOT NULL AND message_id IS NOT NULL AND content IS NOT NULL AND regexp_matches(content, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))) AS rows_out
UNION ALL SELECT 'user_purchases' AS table_name, (SELECT count(*) FROM user_purchases) AS rows_in, (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM user_purchases) WHERE user_id IS NOT NULL AND purchase_id IS NOT NULL AND product_type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount))) AS rows_out
UNION ALL SELECT 'user_session_events' AS table_name, (SELECT count(*) FROM user_session_events) AS rows_in, (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM user_session_events) WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IN ('START', 'END'))) AS rows_out
