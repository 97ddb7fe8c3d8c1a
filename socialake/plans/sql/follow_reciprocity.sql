-- Per following user: distinct accounts followed, those that follow back, and the share.
WITH f AS (SELECT DISTINCT from_user_id AS u, to_user_id AS v FROM relationships WHERE relationship_type = 'FOLLOW' AND from_user_id <> to_user_id)
SELECT f.u AS user_id, count(*) AS follows, count(r.u) AS followed_back, CAST(count(r.u) AS DOUBLE) / count(*) AS reciprocity
FROM f LEFT JOIN f r ON r.u = f.v AND r.v = f.u
GROUP BY f.u
