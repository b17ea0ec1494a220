-- Vehicles of known users.
SELECT v.user_id, v.vehicle_id, v.license_plate
FROM driver_vehicles v WHERE v.user_id IN (SELECT user_id FROM users)
