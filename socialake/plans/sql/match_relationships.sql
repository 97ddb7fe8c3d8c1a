-- The first 25 FRIEND edges by from, to and creation time (nulls last).
SELECT from_user_id, to_user_id, relationship_type, created_at FROM relationships
WHERE relationship_type = 'FRIEND'
ORDER BY from_user_id, to_user_id, created_at NULLS LAST LIMIT 25
