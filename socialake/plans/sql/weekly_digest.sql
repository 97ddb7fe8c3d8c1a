-- Per account: last week's new messages in its groups and new followers, and next week's activities.
WITH members AS (
  SELECT DISTINCT users_id AS id, groups_id AS g FROM groups_users_user WHERE users_id IS NOT NULL AND groups_id IS NOT NULL
), keyed AS (
  SELECT id, g, (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-' || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(h, 18, 3) || '-' || substr(h, 21, 12)
   FROM (SELECT sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))) AS h)) AS user_uuid, (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-' || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(h, 18, 3) || '-' || substr(h, 21, 12)
   FROM (SELECT sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(g AS VARCHAR))) AS h)) AS group_uuid FROM members
), messages AS (
  SELECT DISTINCT message_id, group_id, user_id FROM group_messages
  WHERE created_at >= TIMESTAMPTZ '2024-04-08 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-15 00:00:00+00' AND group_id IS NOT NULL AND user_id IS NOT NULL AND message_id IS NOT NULL AND content IS NOT NULL
  AND regexp_matches(content, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
), fresh AS (
  SELECT id, g, count(*) AS n FROM keyed JOIN messages ON group_id = group_uuid AND user_id <> user_uuid GROUP BY id, g
), m AS (
  SELECT id, sum(n) AS new_messages, first(g ORDER BY n DESC, g) AS busiest_group_id FROM fresh GROUP BY id
), f AS (
  SELECT to_user_id AS id, count(DISTINCT from_user_id) AS new_followers FROM relationships
  WHERE relationship_type = 'FOLLOW' AND from_user_id <> to_user_id
    AND created_at >= TIMESTAMPTZ '2024-04-08 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-15 00:00:00+00' GROUP BY 1
), a AS (
  SELECT members.id, count(*) AS upcoming_activities, first(activities.id ORDER BY scheduled_at, activities.id) AS next_activity_id
  FROM members JOIN activities ON activities.group_id = g
  WHERE scheduled_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND scheduled_at < TIMESTAMPTZ '2024-04-22 00:00:00+00'
    AND coalesce(lower(trim(status)), '') <> 'cancelled' GROUP BY members.id
)
SELECT app_users.id, CAST(coalesce(new_messages, 0) AS BIGINT) AS new_messages, busiest_group_id, coalesce(new_followers, 0) AS new_followers,
       coalesce(upcoming_activities, 0) AS upcoming_activities, next_activity_id
FROM app_users LEFT JOIN m USING (id) LEFT JOIN f USING (id) LEFT JOIN a USING (id)
