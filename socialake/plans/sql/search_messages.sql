-- Per search, the 20 newest messages that hold all its words, and how many match.
WITH searches AS (
  SELECT search, list_distinct(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{Nd}]+')) AS needed
  FROM (VALUES ('park tomorrow'), ('Concert TICKET'), ('morgen im Park'), ('mañana parque'), ('rendez-vous'), ('idée')) AS s(search)
), messages AS (
  SELECT DISTINCT message_id, group_id, created_at, regexp_extract_all(lower(content), '[\p{L}\p{M}\p{Nd}]+') AS words FROM group_messages
  WHERE group_id IS NOT NULL AND user_id IS NOT NULL AND message_id IS NOT NULL AND content IS NOT NULL
  AND regexp_matches(content, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
), matched AS (
  SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY created_at DESC NULLS LAST, message_id) AS INTEGER) AS rank,
         message_id, group_id, created_at, count(*) OVER (PARTITION BY search) AS matches
  FROM searches JOIN messages ON list_has_all(words, needed)
)
SELECT * FROM matched WHERE rank <= 20
