-- The live cache value of every account's profile key and of the global trends.
WITH keys AS (SELECT DISTINCT 'user:' || id || ':profile' AS key FROM app_users UNION SELECT 'trending:global'),
live AS (
WITH ops AS (
  SELECT * FROM cache_ops
  WHERE ts <= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND NOT (op = 'set' AND coalesce(ttl_seconds < 0, false))
), last AS (
  SELECT * FROM ops QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) = 1
)
SELECT key, value, ts AS set_at,
       CASE WHEN ttl_seconds > 0 THEN ts + to_seconds(ttl_seconds) END AS expires_at
FROM last
WHERE op = 'set' AND (ttl_seconds IS NULL OR ttl_seconds <= 0 OR ts + to_seconds(ttl_seconds) > TIMESTAMPTZ '2024-04-15 00:00:00+00')
)
SELECT keys.key, live.value FROM keys LEFT JOIN live ON live.key = keys.key
