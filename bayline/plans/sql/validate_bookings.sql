-- First missing field of each booking and walk-in request, or a negative duration.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), bk AS (
    SELECT seq, CASE WHEN is_obj THEN json_extract_string(body, '$.user_id') END AS user_id, CASE WHEN is_obj THEN json_extract_string(body, '$.vehicle_id') END AS vehicle_id, CASE WHEN is_obj THEN json_extract_string(body, '$.location_id') END AS location_id, CASE WHEN is_obj THEN json_extract_string(body, '$.start_time') END AS start_time, CASE WHEN is_obj THEN json_extract_string(body, '$.duration_hours') END AS duration_hours
    FROM req WHERE method = 'POST' AND path = '/api/parking/reservations'
), wk AS (
    SELECT seq, CASE WHEN is_obj THEN json_extract_string(body, '$.user_id') END AS user_id, CASE WHEN is_obj THEN json_extract_string(body, '$.vehicle_id') END AS vehicle_id, CASE WHEN is_obj THEN json_extract_string(body, '$.location_id') END AS location_id, CASE WHEN is_obj THEN json_extract_string(body, '$.duration') END AS duration, CASE WHEN is_obj THEN json_extract_string(body, '$.amount_paid') END AS amount_paid
    FROM req WHERE method = 'POST' AND path = '/api/parking/sessions'
), failed AS (
    SELECT seq, 'booking' AS kind,
           CASE WHEN NOT (coalesce(user_id, '') <> '' AND coalesce(TRY_CAST(user_id AS DOUBLE) <> 0, true)) THEN 'user_id'
                WHEN NOT (coalesce(vehicle_id, '') <> '' AND coalesce(TRY_CAST(vehicle_id AS DOUBLE) <> 0, true)) THEN 'vehicle_id'
                WHEN NOT (coalesce(location_id, '') <> '' AND coalesce(TRY_CAST(location_id AS DOUBLE) <> 0, true)) THEN 'location_id'
                WHEN coalesce(start_time, '') = '' THEN 'start_time'
                WHEN NOT (coalesce(duration_hours, '') <> '' AND coalesce(TRY_CAST(duration_hours AS DOUBLE) <> 0, true)) THEN 'duration_hours'
                WHEN TRY_CAST(duration_hours AS DOUBLE) < 0 THEN 'negative_duration' END AS failed_field
    FROM bk
    UNION ALL
    SELECT seq, 'walk_in',
           CASE WHEN NOT (coalesce(user_id, '') <> '' AND coalesce(TRY_CAST(user_id AS DOUBLE) <> 0, true)) THEN 'user_id'
                WHEN NOT (coalesce(vehicle_id, '') <> '' AND coalesce(TRY_CAST(vehicle_id AS DOUBLE) <> 0, true)) THEN 'vehicle_id'
                WHEN NOT (coalesce(location_id, '') <> '' AND coalesce(TRY_CAST(location_id AS DOUBLE) <> 0, true)) THEN 'location_id'
                WHEN NOT (coalesce(duration, '') <> '' AND coalesce(TRY_CAST(duration AS DOUBLE) <> 0, true)) THEN 'duration'
                WHEN NOT (coalesce(amount_paid, '') <> '' AND coalesce(TRY_CAST(amount_paid AS DOUBLE) <> 0, true)) THEN 'amount_paid'
                WHEN TRY_CAST(duration AS DOUBLE) < 0 THEN 'negative_duration' END
    FROM wk
)
SELECT seq, kind, failed_field IS NULL AS valid, failed_field FROM failed
