-- Accounts with an email, lowest id per exact email, created at or before the cut-off.
WITH first AS (
  SELECT * FROM app_users WHERE email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY id) = 1
)
SELECT id, first_name, last_name, email, password, created_at, updated_at
FROM first
WHERE created_at IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00'
