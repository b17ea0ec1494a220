-- The user directory.
SELECT user_id, full_name, email, phone_number, user_type FROM users
