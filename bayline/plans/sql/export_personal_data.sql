-- Every record about an account: by its id, its vehicles, its email or its bookings.
WITH mail AS (
    SELECT user_id, lower(email) AS email FROM users
), req AS (
    SELECT seq, path, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM request_log
), named AS (
    SELECT seq, regexp_extract(path, '^/api/admin/users/([0-9]+)$', 1) AS in_path,
           json_extract_string(body, '$.user_id') AS in_body, lower(json_extract_string(body, '$.email')) AS email,
           json_extract_string(body, '$.reservation_id') AS booking
    FROM req
), found AS (
    SELECT user_id, 'users' AS table_name, user_id::VARCHAR AS row_key FROM users
    UNION SELECT user_id, 'previous_users', user_id::VARCHAR FROM previous_users
    UNION SELECT user_id, 'driver_vehicles', vehicle_id::VARCHAR FROM driver_vehicles
    UNION SELECT user_id, 'parking_reservations', reservation_id::VARCHAR FROM parking_reservations
    UNION SELECT user_id, 'saved_cards', card_key FROM saved_cards
    UNION SELECT user_id, 'parking_occupancy', occupancy_id::VARCHAR FROM parking_occupancy JOIN driver_vehicles USING (vehicle_id)
    UNION SELECT user_id, 'booked_stays', booked_stay_id::VARCHAR FROM booked_stays JOIN driver_vehicles USING (vehicle_id)
    UNION SELECT user_id, 'stay_changes', change_seq::VARCHAR FROM stay_changes JOIN driver_vehicles USING (vehicle_id)
    UNION SELECT user_id, 'feedback', feedback_id::VARCHAR FROM feedback
    UNION SELECT m.user_id, 'feedback', feedback_id::VARCHAR FROM feedback f JOIN mail m ON lower(f.email) = m.email
    UNION SELECT u.user_id, 'request_log', seq::VARCHAR FROM named JOIN users u ON u.user_id::VARCHAR IN (in_path, in_body)
    UNION SELECT m.user_id, 'request_log', seq::VARCHAR FROM named JOIN mail m USING (email)
    UNION SELECT r.user_id, 'request_log', seq::VARCHAR FROM named JOIN parking_reservations r ON r.reservation_id::VARCHAR = booking
)
SELECT user_id, table_name, row_key FROM found WHERE user_id IN (SELECT user_id FROM users)
