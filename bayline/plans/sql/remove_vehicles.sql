-- Outcome per vehicle named by a delete request.
WITH ids AS (
    SELECT DISTINCT CAST(regexp_extract(path, '^/api/vehicles/([0-9]+)$', 1) AS BIGINT) AS vehicle_id
    FROM request_log WHERE method = 'DELETE' AND regexp_matches(path, '^/api/vehicles/[0-9]+$')
)
SELECT i.vehicle_id,
       CASE WHEN i.vehicle_id NOT IN (SELECT vehicle_id FROM driver_vehicles) THEN 'no_match'
            WHEN i.vehicle_id IN (SELECT vehicle_id FROM parking_occupancy UNION SELECT vehicle_id FROM parking_reservations)
            THEN 'blocked' ELSE 'deleted' END AS outcome
FROM ids i
