-- Open car parks found for the location ids named by booking requests.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), keys AS (
    SELECT DISTINCT TRY_CAST(location_id AS BIGINT) AS key
    FROM (SELECT CASE WHEN is_obj THEN json_extract_string(body, '$.location_id') END AS location_id FROM req WHERE method = 'POST' AND path = '/api/parking/reservations')
    WHERE TRY_CAST(location_id AS BIGINT) IS NOT NULL
)
SELECT k.key, l.location_id IS NOT NULL AS found, l.name, l.code, l.hourly_rate, l.max_stay_hours
FROM keys k LEFT JOIN parking_locations l ON l.location_id = k.key AND l.disabled = false
