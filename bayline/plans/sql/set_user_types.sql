-- Outcome per user-type request and each user's type after all of them.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), c AS (
    SELECT seq, CAST(regexp_extract(path, '^/api/admin/users/([0-9]+)$', 1) AS BIGINT) AS user_id, CASE WHEN is_obj THEN json_extract_string(body, '$.user_type') END AS user_type
    FROM req WHERE method = 'PUT' AND regexp_matches(path, '^/api/admin/users/[0-9]+$')
), o AS (
    SELECT c.*, u.user_type AS current_type,
           CASE WHEN coalesce(c.user_type IN ('admin', 'driver'), false) = false THEN 'invalid'
                WHEN u.user_id IS NULL THEN 'no_match' ELSE 'applied' END AS outcome
    FROM c LEFT JOIN users u ON u.user_id = c.user_id
), final AS (
    SELECT user_id, arg_max(user_type, seq) AS final_type FROM o WHERE outcome = 'applied' GROUP BY user_id
)
SELECT o.seq, o.user_id, o.outcome, coalesce(f.final_type, o.current_type) AS final_type
FROM o LEFT JOIN final f ON f.user_id = o.user_id
