-- Registration rule flags; passwords are read, never returned.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), g AS (
    SELECT seq, CASE WHEN is_obj THEN json_extract_string(body, '$.firstName') END AS firstName, CASE WHEN is_obj THEN json_extract_string(body, '$.lastName') END AS lastName, CASE WHEN is_obj THEN json_extract_string(body, '$.phone') END AS phone, CASE WHEN is_obj THEN json_extract_string(body, '$.email') END AS email, CASE WHEN is_obj THEN json_extract_string(body, '$.password') END AS password,
           CASE WHEN is_obj THEN json_extract_string(body, '$.confirmPassword') END AS confirmPassword, CASE WHEN is_obj THEN json_extract_string(body, '$.licensePlate') END AS licensePlate
    FROM req WHERE method = 'POST' AND path = '/api/auth/register'
), flags AS (
    SELECT seq,
           coalesce(regexp_replace(firstName, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') <> '' AND regexp_replace(lastName, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') <> '' AND regexp_replace(email, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') <> ''
                    AND regexp_replace(phone, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') <> '' AND password <> '', false) AS has_required,
           coalesce(regexp_full_match(regexp_replace(firstName, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g'), '[A-Za-z\s\x{0B}\p{Z}]+')
                    AND regexp_full_match(regexp_replace(lastName, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g'), '[A-Za-z\s\x{0B}\p{Z}]+'), false) AS names_ok,
           coalesce(password = confirmPassword, false) AS passwords_match,
           coalesce(length(password) >= 8, false) AS pw_length,
           coalesce(regexp_matches(password, '[A-Z]'), false) AS pw_upper,
           coalesce(regexp_matches(password, '[a-z]'), false) AS pw_lower,
           coalesce(regexp_matches(password, '[0-9]'), false) AS pw_digit,
           coalesce(regexp_matches(password, '[!@#$%^&*(),.?":{}|<>]'), false) AS pw_special,
           coalesce(regexp_replace(licensePlate, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') <> '', false) AS has_plate
    FROM g
)
SELECT *, has_required AND names_ok AND passwords_match AND pw_length AND pw_upper AND pw_lower AND pw_digit
          AND pw_special AND has_plate AS valid
FROM flags
