-- Per account: sorted error codes and validity.
WITH e AS (
  SELECT id, list_sort(list_filter([
    CASE WHEN email IS NULL THEN 'email_missing' END,
    CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}@]+@[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}@.]+(\.[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}@.]+)+') THEN 'email_malformed' END,
    CASE WHEN password IS NULL THEN 'password_missing' END], lambda x: x IS NOT NULL)) AS errors
  FROM app_users
)
SELECT id, len(errors) = 0 AS is_valid, errors FROM e
