-- Directory rows containing the term 'an' in id, name, email or phone.
SELECT user_id, full_name, email, phone_number, user_type
FROM users
WHERE contains(CAST(user_id AS VARCHAR), 'an') OR contains(lower(full_name), 'an')
   OR contains(lower(email), 'an') OR contains(phone_number, 'an')
