-- Every account that has an email.
SELECT * FROM app_users WHERE email IS NOT NULL
