-- Session events with user, session and an exact START or END type.
SELECT * FROM user_session_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IN ('START', 'END')
