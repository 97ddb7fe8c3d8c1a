-- Revenue per UTC day in euros, each purchase once, at its day's rate or the latest earlier one.
WITH p AS (
  SELECT DISTINCT ON (purchase_id) CAST(purchase_time AT TIME ZONE 'UTC' AS DATE) AS date, upper(trim(currency)) AS currency,
         CAST(amount AS DECIMAL(18, 6)) AS amount, row_number() OVER () AS rid
  FROM user_purchases
  WHERE user_id IS NOT NULL AND purchase_id IS NOT NULL AND product_type IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND purchase_time IS NOT NULL
), r AS (
  SELECT upper(trim(currency)) AS currency, date, CAST(rate AS DECIMAL(15, 6)) AS rate FROM exchange_rates
  WHERE rate > 0 AND NOT isinf(rate) AND NOT isnan(rate)
  QUALIFY row_number() OVER (PARTITION BY upper(trim(currency)), date ORDER BY published_at DESC, id DESC) = 1
), rated AS (
  SELECT p.date, p.amount, CASE WHEN p.currency = 'EUR' THEN 1 ELSE r.rate END AS rate
  FROM p LEFT JOIN r ON r.currency = p.currency AND r.date <= p.date
  QUALIFY row_number() OVER (PARTITION BY p.rid ORDER BY r.date DESC NULLS LAST) = 1
), d AS (
  SELECT date, count(rate) AS converted, count(*) - count(rate) AS unconverted,
         CAST(round(coalesce(sum(amount * rate) FILTER (WHERE amount > 0), 0), 2) AS DECIMAL(20, 2)) AS gross_eur,
         CAST(round(coalesce(sum(amount * rate) FILTER (WHERE amount < 0), 0), 2) AS DECIMAL(20, 2)) AS refunds_eur
  FROM rated GROUP BY date
)
SELECT *, gross_eur + refunds_eur AS net_eur FROM d
