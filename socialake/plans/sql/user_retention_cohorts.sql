-- Weekly signup cohorts and their active accounts in each week relative to signup.
WITH c AS (
  SELECT id, substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),21,12) AS uid,
         date_trunc('week', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS cohort_week
  FROM app_users
  WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'
), sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
w AS (
  SELECT DISTINCT user_id, date_trunc('week', CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS wk
  FROM user_session_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT CAST(c.cohort_week AS DATE) AS cohort_week, CAST(datediff('day', c.cohort_week, w.wk) / 7 AS INTEGER) AS week_offset,
       any_value(sizes.cohort_size) AS cohort_size, count(DISTINCT c.id) AS active_users
FROM c JOIN w ON w.user_id = c.uid JOIN sizes ON sizes.cohort_week = c.cohort_week
GROUP BY 1, 2
