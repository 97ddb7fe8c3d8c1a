-- The session events read back from their bronze snapshot equal the source rows.
SELECT user_id, event_time, session_id, event_type FROM user_session_events
