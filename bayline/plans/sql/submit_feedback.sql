-- Outcome per feedback request with the trimmed email and message length.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), fb AS (
    SELECT seq, regexp_replace(email, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS email, regexp_replace(message, '^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g') AS message
    FROM (SELECT seq, CASE WHEN is_obj THEN json_extract_string(body, '$.email') END AS email, CASE WHEN is_obj THEN json_extract_string(body, '$.message') END AS message FROM req WHERE method = 'POST' AND path = '/api/feedback')
), checked AS (
    SELECT *, CASE WHEN coalesce(email, '') = '' OR coalesce(message, '') = '' THEN 'required'
                   WHEN length(message) < 50 THEN 'message_length'
                   WHEN NOT regexp_full_match(email, '[^\s\x{0B}\p{Z}]+@[^\s\x{0B}\p{Z}]+\.[^\s\x{0B}\p{Z}]+') THEN 'email'
              END AS failed_rule
    FROM fb
)
SELECT seq, CASE WHEN failed_rule IS NULL THEN 'accepted' ELSE 'invalid' END AS outcome, email,
       CAST(length(message) AS INTEGER) AS message_length
FROM checked
