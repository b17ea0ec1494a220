-- Each booking with car park, plate, bay, hours, cost and bay class.
WITH details AS (
    SELECT r.reservation_id, l.name AS location_name, v.license_plate, r.space_number, r.start_time,
           CAST(date_sub('hour', r.start_time, r.end_time) AS BIGINT) AS hours, r.amount_paid AS total_cost,
           coalesce(s.special_type = 'disabled', false) AS needs_disabled, r.payment_status
    FROM parking_reservations r
    JOIN driver_vehicles v ON v.vehicle_id = r.vehicle_id
    JOIN parking_locations l ON l.location_id = r.location_id
    JOIN parking_spaces s ON s.space_id = r.space_id
)
SELECT * FROM details
