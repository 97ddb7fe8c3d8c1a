-- Membership pairs with both ids, as decimal text.
SELECT CAST(groups_id AS VARCHAR) AS groups_id, CAST(users_id AS VARCHAR) AS users_id
FROM groups_users_user WHERE groups_id IS NOT NULL AND users_id IS NOT NULL
