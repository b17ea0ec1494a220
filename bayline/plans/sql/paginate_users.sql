-- Page 2 (ten rows a page) of the directory searched for 'an' and sorted by name, then email descending.
WITH hits AS (
    SELECT user_id, full_name, email
    FROM users
    WHERE contains(CAST(user_id AS VARCHAR), 'an') OR contains(lower(full_name), 'an')
       OR contains(lower(email), 'an') OR contains(phone_number, 'an')
), ranked AS (
    SELECT user_id, row_number() OVER (ORDER BY full_name ASC, email DESC, user_id ASC) AS position,
           CAST(ceil(count(*) OVER () / 10.0) AS BIGINT) AS total_pages
    FROM hits
)
SELECT user_id, CAST(position AS BIGINT) AS position, total_pages FROM ranked WHERE position BETWEEN 11 AND 20
