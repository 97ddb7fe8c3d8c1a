-- Every user id at either end of a relationship, once.
SELECT from_user_id AS id FROM relationships WHERE from_user_id IS NOT NULL
UNION SELECT to_user_id FROM relationships WHERE to_user_id IS NOT NULL
