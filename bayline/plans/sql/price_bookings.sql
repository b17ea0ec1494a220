-- Price of each booking request with a known car park and positive hours.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), b AS (
    SELECT seq, TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.location_id') END AS BIGINT) AS location_id,
           TRY_CAST(CASE WHEN is_obj THEN json_extract_string(body, '$.duration_hours') END AS DECIMAL(6,2)) AS hours
    FROM req WHERE method = 'POST' AND path = '/api/parking/reservations'
), d AS (
    SELECT b.seq, l.hourly_rate, b.hours,
           CAST(CASE WHEN b.hours >= 24 THEN 0.20 WHEN b.hours >= 12 THEN 0.15 WHEN b.hours >= 8 THEN 0.10 ELSE 0 END
                AS DECIMAL(3,2)) AS discount
    FROM b JOIN parking_locations l ON l.location_id = b.location_id
    WHERE b.hours > 0
)
SELECT seq, hourly_rate, hours AS duration_hours, discount,
       CAST(round(hourly_rate * hours * (1 - discount), 2) AS DECIMAL(10,2)) AS total_cost
FROM d
