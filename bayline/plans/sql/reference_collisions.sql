-- References held by two or more distinct stays or bookings.
WITH h AS (
    SELECT DISTINCT reference_number, 's' || occupancy_id AS holder FROM parking_occupancy WHERE reference_number IS NOT NULL
    UNION
    SELECT DISTINCT reference_number, 'r' || reservation_id FROM parking_reservations WHERE reference_number IS NOT NULL
)
SELECT reference_number, CAST(count(*) AS BIGINT) AS holders FROM h GROUP BY reference_number HAVING count(*) >= 2
