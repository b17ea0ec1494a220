-- Accounts found for the emails of login requests, ignoring case.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), keys AS (
    SELECT DISTINCT key FROM (SELECT CASE WHEN is_obj THEN json_extract_string(body, '$.email') END AS key FROM req WHERE method = 'POST' AND path = '/api/auth/login')
    WHERE key IS NOT NULL
)
SELECT k.key, u.user_id IS NOT NULL AS found, u.user_id, u.full_name, u.email, u.user_type
FROM keys k LEFT JOIN users u ON lower(u.email) = lower(k.key)
