-- Up to five non-friend, non-blocked candidates per user with at least two shared friends.
WITH f0 AS (SELECT from_user_id AS s, to_user_id AS d FROM relationships WHERE relationship_type = 'FRIEND' AND from_user_id <> to_user_id),
f AS (SELECT s, d FROM f0 UNION SELECT d, s FROM f0),
b0 AS (SELECT from_user_id AS s, to_user_id AS d FROM relationships WHERE relationship_type = 'BLOCKED'),
b AS (SELECT s, d FROM b0 UNION SELECT d, s FROM b0),
c AS (
  SELECT x.s AS user_id, y.d AS candidate_id, count(*) AS common_friends
  FROM f x JOIN f y ON x.d = y.s
  WHERE x.s <> y.d
  GROUP BY 1, 2 HAVING count(*) >= 2
), open AS (
  SELECT * FROM c
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.s = c.user_id AND f.d = c.candidate_id)
    AND NOT EXISTS (SELECT 1 FROM b WHERE b.s = c.user_id AND b.d = c.candidate_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, candidate_id) AS rank FROM open
)
SELECT user_id, candidate_id, common_friends, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5
