-- Overlapping pairs of paid bookings on one bay.
WITH p AS (SELECT * FROM parking_reservations WHERE payment_status = 'paid')
SELECT a.space_id, a.reservation_id AS first_id, b.reservation_id AS second_id,
       CAST(date_sub('minute', greatest(a.start_time, b.start_time), least(a.end_time, b.end_time)) AS BIGINT) AS overlap_minutes
FROM p a JOIN p b ON a.space_id = b.space_id AND a.reservation_id < b.reservation_id
WHERE a.end_time > b.start_time AND a.start_time < b.end_time
