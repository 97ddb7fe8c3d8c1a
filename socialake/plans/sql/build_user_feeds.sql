-- Per user, the 20 newest messages of the user's groups, without those of people blocked in either direction.
WITH members AS (
  SELECT users_id AS user_id, (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-' || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(h, 18, 3) || '-' || substr(h, 21, 12)
   FROM (SELECT sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(groups_id AS VARCHAR))) AS h)) AS group_id
  FROM (SELECT DISTINCT users_id, groups_id FROM groups_users_user WHERE users_id IS NOT NULL AND groups_id IS NOT NULL)
), messages AS (
  SELECT DISTINCT message_id, group_id, created_at, user_id AS author FROM group_messages
  WHERE created_at IS NOT NULL AND group_id IS NOT NULL AND user_id IS NOT NULL AND message_id IS NOT NULL AND content IS NOT NULL
  AND regexp_matches(content, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
), pairs AS (
  SELECT from_user_id AS a, to_user_id AS b FROM relationships WHERE relationship_type = 'BLOCKED' AND from_user_id <> to_user_id
), hidden AS (
  SELECT a AS user_id, (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-' || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(h, 18, 3) || '-' || substr(h, 21, 12)
   FROM (SELECT sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(b AS VARCHAR))) AS h)) AS author FROM (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs)
), ranked AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, message_id) AS INTEGER) AS rank, message_id, group_id, created_at
  FROM members JOIN messages USING (group_id)
  WHERE NOT EXISTS (SELECT 1 FROM hidden WHERE hidden.user_id = members.user_id AND hidden.author = messages.author)
)
SELECT * FROM ranked WHERE rank <= 20
