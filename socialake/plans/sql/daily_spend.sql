-- Sum of cleaned purchase amounts per user and UTC day of purchase_time.
SELECT user_id, CAST(purchase_time AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(sum(CAST(amount AS DECIMAL(38, 9))) AS DOUBLE) AS total_money_spend
FROM user_purchases
WHERE user_id IS NOT NULL AND purchase_id IS NOT NULL AND product_type IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount) AND purchase_time IS NOT NULL
GROUP BY 1, 2
