-- Live cache entries at the greatest ts of the log.
WITH ops AS (
  SELECT * FROM cache_ops
  WHERE ts <= (SELECT max(ts) FROM cache_ops) AND NOT (op = 'set' AND coalesce(ttl_seconds < 0, false))
), last AS (
  SELECT * FROM ops QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) = 1
)
SELECT key, value, ts AS set_at,
       CASE WHEN ttl_seconds > 0 THEN ts + to_seconds(ttl_seconds) END AS expires_at
FROM last
WHERE op = 'set' AND (ttl_seconds IS NULL OR ttl_seconds <= 0 OR ts + to_seconds(ttl_seconds) > (SELECT max(ts) FROM cache_ops))
