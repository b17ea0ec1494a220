-- Route, path key and verdict of every distinct request.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), routed AS (
    SELECT *,
           CASE WHEN regexp_matches(path, '^/api/parking/sessions/[^/]+/end$')
                THEN method || ' /api/parking/sessions/:ref/end'
                ELSE method || ' ' || regexp_replace(path, '/[0-9]+(/|$)', '/:id\1', 'g') END AS route,
           CASE WHEN regexp_matches(path, '^/api/parking/sessions/[^/]+/end$')
                THEN regexp_extract(path, '^/api/parking/sessions/([^/]+)/end$', 1)
                ELSE nullif(regexp_extract(path, '/([0-9]+)(/|$)', 1), '') END AS path_key
    FROM req
), verdict AS (
    SELECT *, CASE WHEN body IS NULL THEN NULL WHEN NOT is_obj THEN 'bad_json'
                   WHEN (route = 'POST /api/vehicles' AND ((CASE WHEN is_obj THEN json_extract_string(body, '$.user_id') END IS NOT NULL AND TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.user_id') END AS DOUBLE) IS NULL))) OR (route = 'POST /api/parking/reservations' AND ((CASE WHEN is_obj THEN json_extract_string(body, '$.user_id') END IS NOT NULL AND TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.user_id') END AS DOUBLE) IS NULL) OR (CASE WHEN is_obj THEN json_extract_string(body, '$.vehicle_id') END IS NOT NULL AND TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.vehicle_id') END AS DOUBLE) IS NULL) OR (CASE WHEN is_obj THEN json_extract_string(body, '$.location_id') END IS NOT NULL AND TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.location_id') END AS DOUBLE) IS NULL) OR (CASE WHEN is_obj THEN json_extract_string(body, '$.duration_hours') END IS NOT NULL AND TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.duration_hours') END AS DOUBLE) IS NULL))) OR (route = 'POST /api/parking/sessions' AND ((CASE WHEN is_obj THEN json_extract_string(body, '$.user_id') END IS NOT NULL AND TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.user_id') END AS DOUBLE) IS NULL) OR (CASE WHEN is_obj THEN json_extract_string(body, '$.vehicle_id') END IS NOT NULL AND TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.vehicle_id') END AS DOUBLE) IS NULL) OR (CASE WHEN is_obj THEN json_extract_string(body, '$.location_id') END IS NOT NULL AND TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.location_id') END AS DOUBLE) IS NULL) OR (CASE WHEN is_obj THEN json_extract_string(body, '$.duration') END IS NOT NULL AND TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.duration') END AS DOUBLE) IS NULL) OR (CASE WHEN is_obj THEN json_extract_string(body, '$.amount_paid') END IS NOT NULL AND TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.amount_paid') END AS DOUBLE) IS NULL))) OR (route = 'POST /api/payment/process' AND ((CASE WHEN is_obj THEN json_extract_string(body, '$.reservation_id') END IS NOT NULL AND TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.reservation_id') END AS DOUBLE) IS NULL))) THEN 'bad_type' END AS reject_reason
    FROM routed
)
SELECT seq, received_at, route, path_key, reject_reason IS NULL AS ok, reject_reason FROM verdict
