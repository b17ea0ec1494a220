-- The booking that each booked stay used, whether on the booked bay, and minutes past its end.
WITH fits AS (
    SELECT s.booked_stay_id, r.reservation_id, r.end_time, s.space_id = r.space_id AS on_booked_bay,
           row_number() OVER (PARTITION BY s.booked_stay_id ORDER BY r.start_time DESC, r.reservation_id) AS n
    FROM (SELECT DISTINCT * FROM booked_stays) s JOIN parking_spaces b ON b.space_id = s.space_id
    JOIN parking_reservations r ON r.vehicle_id = s.vehicle_id AND r.location_id = b.location_id
     AND r.payment_status = 'paid' AND s.time_in BETWEEN r.start_time AND r.end_time
)
SELECT s.booked_stay_id, f.reservation_id, f.on_booked_bay,
       CASE WHEN f.reservation_id IS NOT NULL AND s.time_out IS NOT NULL
            THEN greatest(0, CAST(trunc(epoch_us(s.time_out - f.end_time) / 60000000) AS BIGINT)) END AS overrun_minutes
FROM (SELECT DISTINCT * FROM booked_stays) s LEFT JOIN fits f ON f.booked_stay_id = s.booked_stay_id AND f.n = 1
