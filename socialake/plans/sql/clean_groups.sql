-- Groups with a name, lowest id per exact name, created at or before the cut-off.
WITH first AS (
  SELECT * FROM user_groups WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1
)
SELECT id, name, description, created_at, updated_at
FROM first
WHERE created_at IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00'
