-- Every breach of the declared keys, uniqueness, not-null, domain, length and foreign-key rules.
SELECT DISTINCT * FROM (
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'pk_duplicate' AS rule
FROM (SELECT DISTINCT * FROM users) d
WHERE user_id IN (SELECT user_id FROM (SELECT DISTINCT * FROM users) GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'not_null' FROM users WHERE user_id IS NULL
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'not_null' FROM users WHERE full_name IS NULL
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'not_null' FROM users WHERE phone_number IS NULL
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'not_null' FROM users WHERE email IS NULL
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'not_null' FROM users WHERE password_hash IS NULL
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'not_null' FROM users WHERE user_type IS NULL
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'not_null' FROM users WHERE mailing_list IS NULL
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'length' FROM users WHERE length(full_name) > 100
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'length' FROM users WHERE length(phone_number) > 20
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'length' FROM users WHERE length(email) > 255
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'length' FROM users WHERE length(password_hash) > 255
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'enum' FROM users WHERE user_type IS NOT NULL AND user_type NOT IN ('admin', 'driver')
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'enum' FROM users WHERE mailing_list IS NOT NULL AND mailing_list NOT IN ('Yes', 'No')
UNION ALL
SELECT 'driver_vehicles' AS table_name, CAST(vehicle_id AS VARCHAR) AS row_key, 'pk_duplicate' AS rule
FROM (SELECT DISTINCT * FROM driver_vehicles) d
WHERE vehicle_id IN (SELECT vehicle_id FROM (SELECT DISTINCT * FROM driver_vehicles) GROUP BY vehicle_id HAVING count(*) > 1)
UNION ALL
SELECT 'driver_vehicles', CAST(vehicle_id AS VARCHAR), 'not_null' FROM driver_vehicles WHERE vehicle_id IS NULL
UNION ALL
SELECT 'driver_vehicles', CAST(vehicle_id AS VARCHAR), 'not_null' FROM driver_vehicles WHERE user_id IS NULL
UNION ALL
SELECT 'driver_vehicles', CAST(vehicle_id AS VARCHAR), 'not_null' FROM driver_vehicles WHERE license_plate IS NULL
UNION ALL
SELECT 'driver_vehicles', CAST(vehicle_id AS VARCHAR), 'length' FROM driver_vehicles WHERE length(license_plate) > 20
UNION ALL
SELECT 'feedback' AS table_name, CAST(feedback_id AS VARCHAR) AS row_key, 'pk_duplicate' AS rule
FROM (SELECT DISTINCT * FROM feedback) d
WHERE feedback_id IN (SELECT feedback_id FROM (SELECT DISTINCT * FROM feedback) GROUP BY feedback_id HAVING count(*) > 1)
UNION ALL
SELECT 'feedback', CAST(feedback_id AS VARCHAR), 'not_null' FROM feedback WHERE feedback_id IS NULL
UNION ALL
SELECT 'feedback', CAST(feedback_id AS VARCHAR), 'not_null' FROM feedback WHERE email IS NULL
UNION ALL
SELECT 'feedback', CAST(feedback_id AS VARCHAR), 'not_null' FROM feedback WHERE message IS NULL
UNION ALL
SELECT 'feedback', CAST(feedback_id AS VARCHAR), 'length' FROM feedback WHERE length(email) > 255
UNION ALL
SELECT 'feedback', CAST(feedback_id AS VARCHAR), 'enum' FROM feedback WHERE status IS NOT NULL AND status NOT IN ('new', 'in_progress', 'resolved')
UNION ALL
SELECT 'parking_locations' AS table_name, CAST(location_id AS VARCHAR) AS row_key, 'pk_duplicate' AS rule
FROM (SELECT DISTINCT * FROM parking_locations) d
WHERE location_id IN (SELECT location_id FROM (SELECT DISTINCT * FROM parking_locations) GROUP BY location_id HAVING count(*) > 1)
UNION ALL
SELECT 'parking_locations', CAST(location_id AS VARCHAR), 'not_null' FROM parking_locations WHERE location_id IS NULL
UNION ALL
SELECT 'parking_locations', CAST(location_id AS VARCHAR), 'not_null' FROM parking_locations WHERE name IS NULL
UNION ALL
SELECT 'parking_locations', CAST(location_id AS VARCHAR), 'not_null' FROM parking_locations WHERE code IS NULL
UNION ALL
SELECT 'parking_locations', CAST(location_id AS VARCHAR), 'not_null' FROM parking_locations WHERE total_spaces IS NULL
UNION ALL
SELECT 'parking_locations', CAST(location_id AS VARCHAR), 'not_null' FROM parking_locations WHERE hourly_rate IS NULL
UNION ALL
SELECT 'parking_locations', CAST(location_id AS VARCHAR), 'length' FROM parking_locations WHERE length(name) > 100
UNION ALL
SELECT 'parking_locations', CAST(location_id AS VARCHAR), 'length' FROM parking_locations WHERE length(code) > 4
UNION ALL
SELECT 'parking_locations', CAST(location_id AS VARCHAR), 'length' FROM parking_locations WHERE length(disabled_reason) > 255
UNION ALL
SELECT 'parking_spaces' AS table_name, CAST(space_id AS VARCHAR) AS row_key, 'pk_duplicate' AS rule
FROM (SELECT DISTINCT * FROM parking_spaces) d
WHERE space_id IN (SELECT space_id FROM (SELECT DISTINCT * FROM parking_spaces) GROUP BY space_id HAVING count(*) > 1)
UNION ALL
SELECT 'parking_spaces', CAST(space_id AS VARCHAR), 'not_null' FROM parking_spaces WHERE space_id IS NULL
UNION ALL
SELECT 'parking_spaces', CAST(space_id AS VARCHAR), 'not_null' FROM parking_spaces WHERE location_id IS NULL
UNION ALL
SELECT 'parking_spaces', CAST(space_id AS VARCHAR), 'not_null' FROM parking_spaces WHERE space_number IS NULL
UNION ALL
SELECT 'parking_spaces', CAST(space_id AS VARCHAR), 'length' FROM parking_spaces WHERE length(space_number) > 10
UNION ALL
SELECT 'parking_spaces', CAST(space_id AS VARCHAR), 'enum' FROM parking_spaces WHERE special_type IS NOT NULL AND special_type NOT IN ('standard', 'disabled', 'electric', 'family', 'visitor')
UNION ALL
SELECT 'parking_occupancy' AS table_name, CAST(occupancy_id AS VARCHAR) AS row_key, 'pk_duplicate' AS rule
FROM (SELECT DISTINCT * FROM parking_occupancy) d
WHERE occupancy_id IN (SELECT occupancy_id FROM (SELECT DISTINCT * FROM parking_occupancy) GROUP BY occupancy_id HAVING count(*) > 1)
UNION ALL
SELECT 'parking_occupancy', CAST(occupancy_id AS VARCHAR), 'not_null' FROM parking_occupancy WHERE occupancy_id IS NULL
UNION ALL
SELECT 'parking_occupancy', CAST(occupancy_id AS VARCHAR), 'not_null' FROM parking_occupancy WHERE space_id IS NULL
UNION ALL
SELECT 'parking_occupancy', CAST(occupancy_id AS VARCHAR), 'not_null' FROM parking_occupancy WHERE vehicle_id IS NULL
UNION ALL
SELECT 'parking_occupancy', CAST(occupancy_id AS VARCHAR), 'not_null' FROM parking_occupancy WHERE time_in IS NULL
UNION ALL
SELECT 'parking_occupancy', CAST(occupancy_id AS VARCHAR), 'enum' FROM parking_occupancy WHERE payment_status IS NOT NULL AND payment_status NOT IN ('unpaid', 'paid', 'free')
UNION ALL
SELECT 'parking_reservations' AS table_name, CAST(reservation_id AS VARCHAR) AS row_key, 'pk_duplicate' AS rule
FROM (SELECT DISTINCT * FROM parking_reservations) d
WHERE reservation_id IN (SELECT reservation_id FROM (SELECT DISTINCT * FROM parking_reservations) GROUP BY reservation_id HAVING count(*) > 1)
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'not_null' FROM parking_reservations WHERE reservation_id IS NULL
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'not_null' FROM parking_reservations WHERE user_id IS NULL
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'not_null' FROM parking_reservations WHERE vehicle_id IS NULL
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'not_null' FROM parking_reservations WHERE location_id IS NULL
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'not_null' FROM parking_reservations WHERE space_id IS NULL
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'not_null' FROM parking_reservations WHERE space_number IS NULL
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'not_null' FROM parking_reservations WHERE start_time IS NULL
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'not_null' FROM parking_reservations WHERE end_time IS NULL
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'not_null' FROM parking_reservations WHERE amount_paid IS NULL
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'not_null' FROM parking_reservations WHERE reference_number IS NULL
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'not_null' FROM parking_reservations WHERE payment_status IS NULL
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'length' FROM parking_reservations WHERE length(space_number) > 10
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'enum' FROM parking_reservations WHERE payment_status IS NOT NULL AND payment_status NOT IN ('unpaid', 'paid')
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'unique_email' FROM users
WHERE lower(email) IS NOT NULL AND (lower(email)) IN (SELECT (lower(email)) FROM users WHERE lower(email) IS NOT NULL GROUP BY lower(email) HAVING count(DISTINCT user_id) > 1)
UNION ALL
SELECT 'driver_vehicles', CAST(vehicle_id AS VARCHAR), 'unique_plate' FROM driver_vehicles
WHERE lower(license_plate) IS NOT NULL AND (lower(license_plate)) IN (SELECT (lower(license_plate)) FROM driver_vehicles WHERE lower(license_plate) IS NOT NULL GROUP BY lower(license_plate) HAVING count(DISTINCT vehicle_id) > 1)
UNION ALL
SELECT 'parking_locations', CAST(location_id AS VARCHAR), 'unique_code' FROM parking_locations
WHERE code IS NOT NULL AND (code) IN (SELECT (code) FROM parking_locations WHERE code IS NOT NULL GROUP BY code HAVING count(DISTINCT location_id) > 1)
UNION ALL
SELECT 'parking_spaces', CAST(space_id AS VARCHAR), 'unique_space_number' FROM parking_spaces
WHERE location_id IS NOT NULL AND space_number IS NOT NULL AND (location_id, space_number) IN (SELECT (location_id, space_number) FROM parking_spaces WHERE location_id IS NOT NULL AND space_number IS NOT NULL GROUP BY location_id, space_number HAVING count(DISTINCT space_id) > 1)
UNION ALL
SELECT 'driver_vehicles', CAST(vehicle_id AS VARCHAR), 'fk' FROM driver_vehicles WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'parking_spaces', CAST(space_id AS VARCHAR), 'fk' FROM parking_spaces WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM parking_locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'parking_occupancy', CAST(occupancy_id AS VARCHAR), 'fk' FROM parking_occupancy WHERE space_id IS NOT NULL AND space_id NOT IN (SELECT space_id FROM parking_spaces WHERE space_id IS NOT NULL)
UNION ALL
SELECT 'parking_occupancy', CAST(occupancy_id AS VARCHAR), 'fk' FROM parking_occupancy WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM driver_vehicles WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'fk' FROM parking_reservations WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'fk' FROM parking_reservations WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM driver_vehicles WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'fk' FROM parking_reservations WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM parking_locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'parking_reservations', CAST(reservation_id AS VARCHAR), 'fk' FROM parking_reservations WHERE space_id IS NOT NULL AND space_id NOT IN (SELECT space_id FROM parking_spaces WHERE space_id IS NOT NULL)
UNION ALL
SELECT 'feedback', CAST(feedback_id AS VARCHAR), 'fk' FROM feedback WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
)
