-- Purchases with user, id, product type and a non-NaN amount.
SELECT * FROM user_purchases
WHERE user_id IS NOT NULL AND purchase_id IS NOT NULL AND product_type IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount)
