-- Revenue per UTC day and normalized currency, each purchase once, refunds apart.
WITH p AS (
  SELECT DISTINCT ON (purchase_id) * FROM user_purchases
  WHERE user_id IS NOT NULL AND purchase_id IS NOT NULL AND product_type IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND purchase_time IS NOT NULL
)
SELECT CAST(purchase_time AT TIME ZONE 'UTC' AS DATE) AS date, upper(trim(currency)) AS currency,
       count(*) AS purchases,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(20, 2))) FILTER (WHERE amount > 0), 0) AS DECIMAL(20, 2)) AS gross,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(20, 2))) FILTER (WHERE amount < 0), 0) AS DECIMAL(20, 2)) AS refunds,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(20, 2))), 0) AS DECIMAL(20, 2)) AS net
FROM p GROUP BY 1, 2
