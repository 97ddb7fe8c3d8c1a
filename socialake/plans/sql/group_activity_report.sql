-- Per group: distinct members, distinct messages and senders, and planned activities.
WITH g AS (SELECT id, name, substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('group-' || CAST(id AS VARCHAR))),21,12) AS gid FROM user_groups),
mem AS (SELECT groups_id, count(DISTINCT users_id) AS n FROM groups_users_user WHERE groups_id IS NOT NULL GROUP BY 1),
msg AS (SELECT group_id, count(DISTINCT message_id) AS n, count(DISTINCT user_id) AS s FROM group_messages GROUP BY 1),
act AS (SELECT group_id, count(*) AS n FROM activities GROUP BY 1)
SELECT g.id AS group_id, g.name, coalesce(mem.n, 0) AS members, coalesce(msg.n, 0) AS messages,
       coalesce(msg.s, 0) AS senders, coalesce(act.n, 0) AS activities
FROM g LEFT JOIN mem ON mem.groups_id = g.id LEFT JOIN msg ON msg.group_id = g.gid LEFT JOIN act ON act.group_id = g.id
