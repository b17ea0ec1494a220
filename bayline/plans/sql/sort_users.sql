-- The directory ranked by name ascending, then email descending, then id.
SELECT user_id, full_name, email, phone_number,
       CAST(row_number() OVER (ORDER BY full_name ASC, email DESC, user_id ASC) AS BIGINT) AS position
FROM users
