-- Paid bookings running at 2024-07-01 00:00 with hours and minutes left.
SELECT r.reservation_id, r.user_id, r.reference_number, r.start_time, r.end_time, r.space_number,
       l.name AS location_name, l.code AS location_code,
       CAST(date_sub('hour', r.start_time, r.end_time) AS BIGINT) AS duration_hours,
       CAST(greatest(0, date_sub('minute', TIMESTAMP '2024-07-01 00:00:00', r.end_time)) AS BIGINT) AS remaining_minutes
FROM parking_reservations r JOIN parking_locations l ON l.location_id = r.location_id
WHERE r.payment_status = 'paid'
  AND r.start_time <= TIMESTAMP '2024-07-01 00:00:00' AND r.end_time >= TIMESTAMP '2024-07-01 00:00:00'
