-- Up to five groups per user that friends are members of and the user is not.
WITH f0 AS (SELECT from_user_id AS s, to_user_id AS d FROM relationships WHERE relationship_type = 'FRIEND' AND from_user_id <> to_user_id),
f AS (SELECT s, d FROM f0 UNION SELECT d, s FROM f0),
m AS (SELECT DISTINCT users_id, groups_id FROM groups_users_user WHERE users_id IS NOT NULL AND groups_id IN (SELECT id FROM user_groups)),
c AS (
  SELECT f.s AS user_id, m.groups_id AS group_id, count(*) AS friends_in_group FROM f JOIN m ON m.users_id = f.d
  WHERE NOT EXISTS (SELECT 1 FROM m own WHERE own.users_id = f.s AND own.groups_id = m.groups_id)
  GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY friends_in_group DESC, group_id) AS INTEGER) AS rank FROM c
QUALIFY rank <= 5
