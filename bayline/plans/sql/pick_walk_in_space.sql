-- The k-th valid walk-in of a car park and class takes the k-th free bay of that class.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), wk AS (
    SELECT seq, TRY_CAST(user_id AS BIGINT) AS user_id, TRY_CAST(vehicle_id AS BIGINT) AS vehicle_id,
           TRY_CAST(location_id AS BIGINT) AS location_id, TRY_CAST(duration AS DECIMAL(6,2)) AS duration,
           TRY_CAST(amount_paid AS DECIMAL(10,2)) AS amount_paid,
           coalesce(lower(needs_disabled) = 'true', false) AS accessible
    FROM (SELECT seq, CASE WHEN is_obj THEN json_extract_string(body, '$.user_id') END AS user_id, CASE WHEN is_obj THEN json_extract_string(body, '$.vehicle_id') END AS vehicle_id, CASE WHEN is_obj THEN json_extract_string(body, '$.location_id') END AS location_id, CASE WHEN is_obj THEN json_extract_string(body, '$.duration') END AS duration,
                 CASE WHEN is_obj THEN json_extract_string(body, '$.amount_paid') END AS amount_paid, CASE WHEN is_obj THEN json_extract_string(body, '$.needs_disabled') END AS needs_disabled
          FROM req WHERE method = 'POST' AND path = '/api/parking/sessions')
), valid AS (
    SELECT * FROM wk
    WHERE coalesce(user_id, 0) <> 0 AND coalesce(vehicle_id, 0) <> 0 AND coalesce(location_id, 0) <> 0
      AND duration > 0 AND coalesce(amount_paid, 0) <> 0
), free AS (
    SELECT space_id, location_id, special_type = 'disabled' AS accessible,
           row_number() OVER (PARTITION BY location_id, special_type = 'disabled' ORDER BY space_id) AS k
    FROM parking_spaces
    WHERE is_disabled = false AND special_type IS NOT NULL
      AND space_id NOT IN (SELECT space_id FROM parking_occupancy WHERE time_out IS NULL)
), ranked AS (
    SELECT seq, location_id, accessible, row_number() OVER (PARTITION BY location_id, accessible ORDER BY seq) AS k
    FROM valid
)
SELECT r.seq, f.space_id FROM ranked r
LEFT JOIN free f ON f.location_id = r.location_id AND f.accessible = r.accessible AND f.k = r.k
