-- Booking details joined to the price breakdown.
WITH b AS (
    SELECT r.reservation_id, r.end_time, CAST(round(r.amount_paid * 100) AS BIGINT) AS pence,
           date_sub('hour', r.start_time, r.end_time) AS h, s.special_type
    FROM parking_reservations r LEFT JOIN parking_spaces s ON s.space_id = r.space_id
    WHERE r.amount_paid IS NOT NULL AND date_sub('hour', r.start_time, r.end_time) > 0
), d AS (
    SELECT *, CASE WHEN h >= 24 THEN 20 WHEN h >= 12 THEN 15 WHEN h >= 8 THEN 10 ELSE 0 END AS dp FROM b
), summary AS (
    SELECT reservation_id, end_time,
           CAST(((2 * pence + h) // (2 * h)) / 100.0 AS DECIMAL(10,2)) AS effective_rate,
           CAST(((2 * pence * dp + (100 - dp)) // (2 * (100 - dp))) / 100.0 AS DECIMAL(10,2)) AS discount_amount,
           CASE WHEN h = 1 THEN '1 hour' ELSE CAST(h AS VARCHAR) || ' hours' END AS hours_label,
           CASE WHEN special_type = 'disabled' THEN 'Disabled Bay' ELSE 'Standard Bay' END AS bay_label
    FROM d
), details AS (
    SELECT r.reservation_id, l.name AS location_name, v.license_plate, r.space_number, r.start_time,
           CAST(date_sub('hour', r.start_time, r.end_time) AS BIGINT) AS hours, r.amount_paid AS total_cost,
           coalesce(s.special_type = 'disabled', false) AS needs_disabled, r.payment_status
    FROM parking_reservations r
    JOIN driver_vehicles v ON v.vehicle_id = r.vehicle_id
    JOIN parking_locations l ON l.location_id = r.location_id
    JOIN parking_spaces s ON s.space_id = r.space_id
)
SELECT d.reservation_id, d.location_name, d.license_plate, d.space_number, d.start_time, s.end_time,
       CAST(d.total_cost AS DECIMAL(10,2)) AS total_cost, s.effective_rate, s.discount_amount, s.hours_label, s.bay_label
FROM details d JOIN summary s ON s.reservation_id = d.reservation_id
