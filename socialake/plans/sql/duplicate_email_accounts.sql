-- Mailboxes, trimmed and lower-cased, that two or more accounts hold.
WITH k AS (
  SELECT id, email, lower(regexp_replace(email, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS email_norm
  FROM app_users WHERE email IS NOT NULL
)
SELECT email_norm, count(*) AS account_count, list_sort(list(id)) AS ids, count(DISTINCT email) AS spellings
FROM k GROUP BY email_norm HAVING count(*) >= 2
