-- Cleaned message rows per user and UTC day of created_at.
SELECT user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(count(*) AS INTEGER) AS total_message_send_this_day
FROM group_messages
WHERE group_id IS NOT NULL AND user_id IS NOT NULL AND message_id IS NOT NULL AND content IS NOT NULL
  AND regexp_matches(content, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  AND created_at IS NOT NULL
GROUP BY 1, 2
