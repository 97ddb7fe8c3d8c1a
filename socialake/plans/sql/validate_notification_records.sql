-- Per notification row: sorted error codes and validity.
WITH e AS (
  SELECT notification_id, state, list_sort(list_filter([
    CASE WHEN notification_id IS NULL OR NOT regexp_full_match(notification_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'notification_id_invalid' END,
    CASE WHEN user_id IS NULL OR NOT regexp_full_match(user_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'user_invalid' END,
    CASE WHEN content IS NULL THEN 'content_missing' END,
    CASE WHEN state IS NULL THEN 'state_missing' END,
    CASE WHEN notification_time IS NULL THEN 'time_missing' END], lambda x: x IS NOT NULL)) AS errors
  FROM user_notifications
)
SELECT notification_id, state, len(errors) = 0 AS is_valid, errors FROM e
