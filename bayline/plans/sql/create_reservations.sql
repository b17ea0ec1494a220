-- Outcome of each booking request applied in arrival order.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), bk AS (
    SELECT seq, TRY_CAST(user_id AS BIGINT) AS user_id, TRY_CAST(vehicle_id AS BIGINT) AS vehicle_id,
           TRY_CAST(location_id AS BIGINT) AS location_id,
           TRY_CAST(regexp_replace(start_time, 'Z$', '') AS TIMESTAMP) AS start_time,
           TRY_CAST(duration_hours AS DECIMAL(6,2)) AS duration_hours,
           coalesce(lower(needs_disabled) = 'true', false) AS accessible
    FROM (SELECT seq, CASE WHEN is_obj THEN json_extract_string(body, '$.user_id') END AS user_id, CASE WHEN is_obj THEN json_extract_string(body, '$.vehicle_id') END AS vehicle_id, CASE WHEN is_obj THEN json_extract_string(body, '$.location_id') END AS location_id, CASE WHEN is_obj THEN json_extract_string(body, '$.start_time') END AS start_time,
                 CASE WHEN is_obj THEN json_extract_string(body, '$.duration_hours') END AS duration_hours, CASE WHEN is_obj THEN json_extract_string(body, '$.needs_disabled') END AS needs_disabled
          FROM req WHERE method = 'POST' AND path = '/api/parking/reservations')
), valid AS (
    SELECT *, start_time + to_microseconds(CAST(duration_hours * 3600000000 AS BIGINT)) AS end_time
    FROM bk
    WHERE coalesce(user_id, 0) <> 0 AND coalesce(vehicle_id, 0) <> 0 AND coalesce(location_id, 0) <> 0
      AND start_time IS NOT NULL AND duration_hours > 0
), bays AS (
    SELECT space_id, location_id, space_number, special_type = 'disabled' AS accessible
    FROM parking_spaces WHERE is_disabled = false AND special_type IS NOT NULL
), free AS (
    SELECT v.seq, b.space_id, b.space_number
    FROM valid v JOIN bays b ON b.location_id = v.location_id AND b.accessible = v.accessible
    WHERE NOT EXISTS (
        SELECT 1 FROM parking_reservations p
        WHERE p.space_id = b.space_id AND p.payment_status = 'paid'
          AND p.end_time > v.start_time AND p.start_time < v.end_time)
), pick AS (
    SELECT seq, min(space_id) AS space_id FROM free GROUP BY seq
), placed AS (
    SELECT v.seq, l.hourly_rate, v.duration_hours, v.end_time, p.space_id
    FROM valid v JOIN parking_locations l ON l.location_id = v.location_id AND l.disabled = false
    LEFT JOIN pick p ON p.seq = v.seq
), outcome AS (
    SELECT b.seq,
           CASE WHEN v.seq IS NULL THEN 'invalid' WHEN pl.seq IS NULL THEN 'location_unavailable'
                WHEN pl.space_id IS NULL THEN 'no_space' ELSE 'created' END AS outcome,
           pl.space_id, pl.end_time, pl.hourly_rate, pl.duration_hours
    FROM bk b LEFT JOIN valid v ON v.seq = b.seq LEFT JOIN placed pl ON pl.seq = b.seq
)
SELECT o.seq, o.outcome,
       CASE WHEN o.outcome = 'created' THEN o.space_id END AS space_id,
       CASE WHEN o.outcome = 'created' THEN s.space_number END AS space_number,
       CASE WHEN o.outcome = 'created' THEN o.end_time END AS end_time,
       CASE WHEN o.outcome = 'created' THEN CAST(round(o.hourly_rate * o.duration_hours
            * (1 - CASE WHEN o.duration_hours >= 24 THEN 0.20 WHEN o.duration_hours >= 12 THEN 0.15
                        WHEN o.duration_hours >= 8 THEN 0.10 ELSE 0 END), 2) AS DECIMAL(10,2)) END AS total_cost
FROM outcome o LEFT JOIN parking_spaces s ON s.space_id = o.space_id
