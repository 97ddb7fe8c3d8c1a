-- Per message row: sorted error codes and validity.
WITH e AS (
  SELECT group_id, message_id, list_sort(list_filter([
    CASE WHEN group_id IS NULL OR NOT regexp_full_match(group_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'conversation_invalid' END,
    CASE WHEN message_id IS NULL OR NOT regexp_full_match(message_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'message_id_invalid' END,
    CASE WHEN user_id IS NULL OR NOT regexp_full_match(user_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'sender_invalid' END,
    CASE WHEN content IS NULL THEN 'content_missing' END,
    CASE WHEN created_at IS NULL THEN 'created_at_missing' END], lambda x: x IS NOT NULL)) AS errors
  FROM group_messages
)
SELECT group_id, message_id, len(errors) = 0 AS is_valid, errors FROM e
