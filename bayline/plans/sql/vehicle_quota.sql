-- Vehicles per user and whether four are reached.
SELECT u.user_id, CAST(count(v.vehicle_id) AS BIGINT) AS vehicle_count, count(v.vehicle_id) >= 4 AS at_limit
FROM users u LEFT JOIN driver_vehicles v ON v.user_id = u.user_id
GROUP BY u.user_id
