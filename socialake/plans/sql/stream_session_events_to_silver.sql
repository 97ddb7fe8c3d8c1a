-- Streamed session events after cleaning: the cleaned table, repeats included.
SELECT * FROM user_session_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IN ('START', 'END')
