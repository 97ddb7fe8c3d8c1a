-- Per signup week: buyers, buyers with another purchase within 30 days after their first, and the rate.
WITH p AS (
  SELECT user_id, purchase_time FROM user_purchases
  WHERE user_id IS NOT NULL AND purchase_id IS NOT NULL AND product_type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
    AND purchase_time IS NOT NULL
), f AS (SELECT user_id, min(purchase_time) AS first_at FROM p GROUP BY 1),
r AS (
  SELECT f.user_id, count(p.user_id) > 0 AS rep FROM f LEFT JOIN p
    ON p.user_id = f.user_id AND p.purchase_time > f.first_at AND p.purchase_time <= f.first_at + INTERVAL 30 DAY
  GROUP BY f.user_id
), c AS (SELECT substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),21,12) AS user_id, CAST(date_trunc('week', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cohort_week FROM app_users)
SELECT c.cohort_week, count(*) AS buyers, CAST(sum(CASE WHEN r.rep THEN 1 ELSE 0 END) AS BIGINT) AS repeat_buyers,
       CAST(sum(CASE WHEN r.rep THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS repeat_rate
FROM c JOIN r USING (user_id) GROUP BY 1
