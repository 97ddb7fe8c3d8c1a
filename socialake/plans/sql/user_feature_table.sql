-- Per account: sessions and messages in the 7 days, spend, notifications and clicks in the 30 days before 2024-04-15.
WITH u AS (SELECT id, created_at, substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),21,12) AS uid FROM app_users),
s AS (SELECT user_id, count(DISTINCT session_id) AS n FROM user_session_events
      WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IN ('START', 'END')
        AND event_time >= TIMESTAMPTZ '2024-04-08 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-04-15 00:00:00+00' GROUP BY 1),
m AS (SELECT user_id, count(*) AS n FROM group_messages
      WHERE group_id IS NOT NULL AND user_id IS NOT NULL AND message_id IS NOT NULL AND content IS NOT NULL
        AND regexp_matches(content, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
        AND created_at >= TIMESTAMPTZ '2024-04-08 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-15 00:00:00+00' GROUP BY 1),
p AS (SELECT user_id, sum(CAST(amount AS DECIMAL(38, 9))) AS spend FROM user_purchases
      WHERE user_id IS NOT NULL AND purchase_id IS NOT NULL AND product_type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
        AND purchase_time >= TIMESTAMPTZ '2024-03-16 00:00:00+00' AND purchase_time < TIMESTAMPTZ '2024-04-15 00:00:00+00' GROUP BY 1),
n AS (SELECT user_id, count(DISTINCT notification_id) AS n, count(DISTINCT notification_id) FILTER (WHERE state = 'CLICKED') AS c
      FROM user_notifications
      WHERE notification_time >= TIMESTAMPTZ '2024-03-16 00:00:00+00' AND notification_time < TIMESTAMPTZ '2024-04-15 00:00:00+00' GROUP BY 1)
SELECT u.id, coalesce(s.n, 0) AS sessions_7d, coalesce(m.n, 0) AS messages_7d, CAST(coalesce(p.spend, 0) AS DOUBLE) AS spend_30d,
       coalesce(n.n, 0) AS notifications_30d, coalesce(n.c, 0) AS clicks_30d,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-04-15 00:00:00+00') - epoch_us(u.created_at)) / 86400000000.0) AS INTEGER) AS days_since_signup
FROM u LEFT JOIN s ON s.user_id = u.uid LEFT JOIN m ON m.user_id = u.uid LEFT JOIN p ON p.user_id = u.uid LEFT JOIN n ON n.user_id = u.uid
