-- Accounts with session events in March 2024 and none in April 2024, with their last March session date.
WITH e AS (SELECT user_id, event_time FROM user_session_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
p AS (
  SELECT user_id,
         count(*) FILTER (WHERE event_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-04-01 00:00:00+00') AS before,
         count(*) FILTER (WHERE event_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-05-01 00:00:00+00') AS after,
         max(event_time) FILTER (WHERE event_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-04-01 00:00:00+00') AS last_at
  FROM e GROUP BY 1
)
SELECT u.id, u.email, CAST(p.last_at AT TIME ZONE 'UTC' AS DATE) AS last_session_date
FROM app_users u JOIN p ON p.user_id = substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(u.id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(u.id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(u.id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(u.id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(u.id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(u.id AS VARCHAR))),21,12)
WHERE p.before > 0 AND p.after = 0
