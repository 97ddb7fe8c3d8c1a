-- Accounts whose user UUID appears in no session, message or purchase row.
SELECT id, email, created_at FROM app_users
WHERE substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),14,3) || '-' || translate(substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('f47ac10b58cc4372a5670e02b2c3d479') || encode('user-' || CAST(id AS VARCHAR))),21,12) NOT IN (
  SELECT user_id FROM user_session_events WHERE user_id IS NOT NULL
  UNION SELECT user_id FROM group_messages WHERE user_id IS NOT NULL
  UNION SELECT user_id FROM user_purchases WHERE user_id IS NOT NULL
)
