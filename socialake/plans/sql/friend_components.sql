-- Connected components of the undirected FRIEND graph, labelled by their smallest user id.
WITH RECURSIVE f0 AS (SELECT from_user_id AS s, to_user_id AS d FROM relationships WHERE relationship_type = 'FRIEND' AND from_user_id <> to_user_id),
f AS (SELECT s, d FROM f0 UNION SELECT d, s FROM f0),
reach(node, origin) AS (
  SELECT DISTINCT s, s FROM f
  UNION
  SELECT f.d, reach.origin FROM reach JOIN f ON f.s = reach.node
), labels AS (SELECT node, min(origin) AS component_id FROM reach GROUP BY node)
SELECT node AS user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
