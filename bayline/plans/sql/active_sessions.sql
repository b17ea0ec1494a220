-- Each user's latest-starting session at 2024-07-01 00:00; walk-ins win ties, then the higher id.
WITH st AS (SELECT DISTINCT * FROM parking_occupancy WHERE time_out IS NULL),
walk_ins AS (
    SELECT 'immediate' AS session_type, st.occupancy_id AS session_id, v.user_id, st.reference_number, st.time_in,
           st.time_in + to_hours(l.max_stay_hours) AS end_time, CAST(l.max_stay_hours AS BIGINT) AS duration_hours,
           CASE WHEN l.max_stay_hours IS NULL THEN NULL
                ELSE CAST(greatest(0, l.max_stay_hours * 60
                                      - date_sub('minute', st.time_in, TIMESTAMP '2024-07-01 00:00:00')) AS BIGINT)
           END AS remaining_minutes,
           s.space_number, l.name AS location_name, l.code AS location_code
    FROM st
    JOIN driver_vehicles v ON v.vehicle_id = st.vehicle_id
    JOIN parking_spaces s ON s.space_id = st.space_id
    JOIN parking_locations l ON l.location_id = s.location_id
), bookings AS (
    SELECT 'reservation' AS session_type, r.reservation_id AS session_id, r.user_id, r.reference_number,
           r.start_time AS time_in, r.end_time, CAST(date_sub('hour', r.start_time, r.end_time) AS BIGINT) AS duration_hours,
           CAST(greatest(0, date_sub('minute', TIMESTAMP '2024-07-01 00:00:00', r.end_time)) AS BIGINT) AS remaining_minutes,
           r.space_number, l.name AS location_name, l.code AS location_code
    FROM parking_reservations r JOIN parking_locations l ON l.location_id = r.location_id
    WHERE r.payment_status = 'paid'
      AND r.start_time <= TIMESTAMP '2024-07-01 00:00:00' AND r.end_time >= TIMESTAMP '2024-07-01 00:00:00'
), candidates AS (SELECT * FROM walk_ins UNION ALL SELECT * FROM bookings),
active AS (
    SELECT * FROM candidates
    WHERE user_id IN (SELECT user_id FROM users)
    QUALIFY row_number() OVER (PARTITION BY user_id
                               ORDER BY time_in DESC, (session_type = 'immediate') DESC, session_id DESC) = 1
)
SELECT user_id, session_id, reference_number, session_type, time_in, end_time, space_number, location_name,
       location_code, remaining_minutes AS total_remaining_minutes,
       CAST(remaining_minutes // 60 AS BIGINT) AS remaining_hours, CAST(remaining_minutes % 60 AS BIGINT) AS remaining_minutes
FROM active
