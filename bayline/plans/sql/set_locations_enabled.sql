-- Final enabled state of each existing car park named by disable or enable requests.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), c AS (
    SELECT seq, CAST(regexp_extract(path, '^/api/admin/locations/([0-9]+)/(disable|enable)$', 1) AS BIGINT) AS location_id,
           regexp_extract(path, '/(disable|enable)$', 1) = 'enable' AS enabled, CASE WHEN is_obj THEN json_extract_string(body, '$.reason') END AS reason
    FROM req WHERE method = 'PUT' AND regexp_matches(path, '^/api/admin/locations/[0-9]+/(disable|enable)$')
), last AS (
    SELECT location_id, max(seq) AS last_seq FROM c
    WHERE location_id IN (SELECT location_id FROM parking_locations) GROUP BY location_id
)
SELECT l.location_id, NOT c.enabled AS disabled, CASE WHEN c.enabled THEN NULL ELSE c.reason END AS disabled_reason,
       l.last_seq
FROM last l JOIN c ON c.seq = l.last_seq
