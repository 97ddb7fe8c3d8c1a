-- Pairs with FRIEND edges both ways; since = later of each direction's earliest time.
WITH f AS (SELECT * FROM relationships WHERE relationship_type = 'FRIEND' AND from_user_id <> to_user_id),
d AS (SELECT from_user_id AS a, to_user_id AS b, min(created_at) AS first_at FROM f GROUP BY 1, 2)
SELECT x.a AS user_a, x.b AS user_b,
       CASE WHEN x.first_at IS NULL OR y.first_at IS NULL THEN NULL ELSE greatest(x.first_at, y.first_at) END AS since
FROM d x JOIN d y ON x.a = y.b AND x.b = y.a
WHERE x.a < x.b
