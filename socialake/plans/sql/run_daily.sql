-- Rows of every dataset one daily run for 2024-04-30 writes: the day's extracts, their cleaning,
-- and both gold tables, with read receipts limited to those updated that day.
WITH n AS (
  SELECT * FROM user_notifications
  WHERE user_id IS NOT NULL AND notification_id IS NOT NULL AND content IS NOT NULL AND state IN ('SEEN', 'DELETED', 'CLICKED')
), st AS (
  SELECT substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(user_id AS VARCHAR))),21,12) AS su, substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('notification-' || CAST(notification_id AS VARCHAR))),21,12) AS sn, status
  FROM notification_states WHERE user_id IS NOT NULL AND status IS NOT NULL
    AND updated_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00' AND updated_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'
), flagged AS (
  SELECT n.user_id, n.notification_id, n.content AS content_notif, n.notification_time AS notif_ts,
         CAST(n.notification_time AT TIME ZONE 'UTC' AS DATE) AS notif_date,
         (n.state = 'CLICKED' OR coalesce(lower(st.status) = 'read', false)) AS is_success
  FROM n LEFT JOIN st ON n.user_id = st.su AND n.notification_id = st.sn
), ev AS (
  SELECT * FROM user_session_events
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IN ('START', 'END') AND event_time IS NOT NULL
), b AS (
  SELECT session_id,
         min(event_time) FILTER (WHERE event_type = 'START') AS session_start,
         max(event_time) FILTER (WHERE event_type = 'END') AS session_end
  FROM ev GROUP BY session_id
), owner AS (
  SELECT ev.session_id, min(ev.user_id) AS user_id
  FROM ev JOIN b ON ev.session_id = b.session_id AND ev.event_type = 'START' AND ev.event_time = b.session_start
  GROUP BY ev.session_id
), sessions AS (
  SELECT b.session_id, owner.user_id, b.session_start, epoch_us(b.session_end) - epoch_us(b.session_start) AS duration_us,
         CAST(b.session_start AT TIME ZONE 'UTC' AS DATE) AS session_date
  FROM b JOIN owner USING (session_id)
  WHERE b.session_start IS NOT NULL AND b.session_end IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER () AS rid FROM flagged
), after AS (
  SELECT numbered.rid, any_value(numbered.user_id) AS user_id, any_value(notification_id) AS notification_id,
         any_value(content_notif) AS content_notif, any_value(notif_ts) AS notif_ts, any_value(notif_date) AS notif_date,
         any_value(is_success) AS is_success, count(sessions.session_id) AS sessions_after,
         coalesce(sum(sessions.duration_us), 0) AS time_after_us
  FROM numbered LEFT JOIN sessions
    ON numbered.user_id = sessions.user_id AND numbered.notif_date = sessions.session_date
   AND sessions.session_start >= numbered.notif_ts
  GROUP BY numbered.rid
), impact AS (
  SELECT user_id, content_notif, notif_date, is_success, CAST(sum(time_after_us) AS BIGINT) AS time_us
  FROM after WHERE notif_date IS NOT NULL GROUP BY 1, 2, 3, 4
), s AS (
  SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS date,
         count(DISTINCT session_id) AS c, max(event_time) - min(event_time) AS span
  FROM ev GROUP BY 1, 2
), m AS (
  SELECT user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS n
  FROM group_messages
  WHERE group_id IS NOT NULL AND user_id IS NOT NULL AND message_id IS NOT NULL AND content IS NOT NULL
    AND regexp_matches(content, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
    AND created_at IS NOT NULL
  GROUP BY 1, 2
), p AS (
  SELECT user_id, CAST(purchase_time AT TIME ZONE 'UTC' AS DATE) AS date, sum(CAST(amount AS DECIMAL(38, 9))) AS spend
  FROM user_purchases
  WHERE user_id IS NOT NULL AND purchase_id IS NOT NULL AND product_type IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND purchase_time IS NOT NULL
  GROUP BY 1, 2
), activity AS (
  SELECT coalesce(s.user_id, m.user_id, p.user_id) AS user_id,
         coalesce(s.date, m.date, p.date) AS date,
         CAST(coalesce(s.c, 0) AS INTEGER) AS total_nbr_connexion,
         coalesce(s.span, INTERVAL 0 SECOND) AS total_spend_time,
         CAST(coalesce(m.n, 0) AS INTEGER) AS total_message_send_this_day,
         CAST(coalesce(p.spend, 0) AS DOUBLE) AS total_money_spend,
         coalesce(p.spend, 0) AS spend_exact
  FROM s
  FULL OUTER JOIN m ON s.user_id = m.user_id AND s.date = m.date
  FULL OUTER JOIN p ON coalesce(s.user_id, m.user_id) = p.user_id AND coalesce(s.date, m.date) = p.date
)
SELECT 'bronze' AS layer, 'app_users' AS table_name, (SELECT count(*) FROM (SELECT * FROM app_users WHERE created_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-05-01 00:00:00+00')) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'user_groups' AS table_name, (SELECT count(*) FROM (SELECT * FROM user_groups WHERE created_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-05-01 00:00:00+00')) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'groups_users_user' AS table_name, (SELECT count(*) FROM (SELECT * FROM groups_users_user)) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'activities' AS table_name, (SELECT count(*) FROM (SELECT * FROM activities WHERE created_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-05-01 00:00:00+00')) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'notification_states' AS table_name, (SELECT count(*) FROM (SELECT * FROM notification_states WHERE updated_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00' AND updated_at < TIMESTAMPTZ '2024-05-01 00:00:00+00')) AS row_count
UNION ALL SELECT 'bronze', 'user_notifications', (SELECT count(*) FROM user_notifications)
UNION ALL SELECT 'bronze', 'group_messages', (SELECT count(*) FROM group_messages)
UNION ALL SELECT 'bronze', 'user_purchases', (SELECT count(*) FROM user_purchases)
UNION ALL SELECT 'bronze', 'user_session_events', (SELECT count(*) FROM user_session_events)
UNION ALL SELECT 'silver', 'app_users', (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM (SELECT * FROM app_users WHERE created_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-05-01 00:00:00+00') WHERE email IS NOT NULL QUALIFY row_number() OVER (PARTITION BY email ORDER BY id) = 1) WHERE created_at IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00'))
UNION ALL SELECT 'silver', 'user_groups', (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM (SELECT * FROM user_groups WHERE created_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-05-01 00:00:00+00') WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1) WHERE created_at IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00'))
UNION ALL SELECT 'silver', 'groups_users_user', (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM groups_users_user) WHERE groups_id IS NOT NULL AND users_id IS NOT NULL))
UNION ALL SELECT 'silver', 'activities', (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM activities WHERE created_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-05-01 00:00:00+00') WHERE title IS NOT NULL AND scheduled_at IS NOT NULL AND scheduled_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00'))
UNION ALL SELECT 'silver', 'notification_states', (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM notification_states WHERE updated_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00' AND updated_at < TIMESTAMPTZ '2024-05-01 00:00:00+00') WHERE user_id IS NOT NULL AND status IS NOT NULL))
UNION ALL SELECT 'silver', 'user_notifications', (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM user_notifications) WHERE user_id IS NOT NULL AND notification_id IS NOT NULL AND content IS NOT NULL AND state IN ('SEEN', 'DELETED', 'CLICKED')))
UNION ALL SELECT 'silver', 'group_messages', (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM group_messages) WHERE group_id IS NOT NULL AND user_id IS NOT NULL AND message_id IS NOT NULL AND content IS NOT NULL AND regexp_matches(content, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')))
UNION ALL SELECT 'silver', 'user_purchases', (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM user_purchases) WHERE user_id IS NOT NULL AND purchase_id IS NOT NULL AND product_type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)))
UNION ALL SELECT 'silver', 'user_session_events', (SELECT count(*) FROM (SELECT * FROM (SELECT * FROM user_session_events) WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IN ('START', 'END')))
UNION ALL SELECT 'gold', 'gold_user_activity_per_day', (SELECT count(*) FROM activity)
UNION ALL SELECT 'gold', 'gold_notif_impact_per_day', (SELECT count(*) FROM impact)
UNION ALL SELECT 'warehouse', 'gold_user_activity_per_day', (SELECT count(*) FROM activity)
UNION ALL SELECT 'warehouse', 'gold_notif_impact_per_day', (SELECT count(*) FROM impact)
UNION ALL SELECT 'backup', 'gold_user_activity_per_day', (SELECT count(*) FROM activity)
UNION ALL SELECT 'backup', 'gold_notif_impact_per_day', (SELECT count(*) FROM impact)
