-- Read states with a user and a status.
SELECT * FROM notification_states WHERE user_id IS NOT NULL AND status IS NOT NULL
