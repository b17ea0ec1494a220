-- Open walk-ins past their car park's maximum stay at 2024-07-01 00:00.
WITH st AS (SELECT DISTINCT * FROM parking_occupancy WHERE time_out IS NULL AND time_in <= TIMESTAMP '2024-07-01 00:00:00'),
ends AS (
    SELECT st.occupancy_id, s.location_id, st.vehicle_id, st.time_in + to_hours(l.max_stay_hours) AS end_time
    FROM st JOIN parking_spaces s ON s.space_id = st.space_id
    JOIN parking_locations l ON l.location_id = s.location_id
    WHERE l.max_stay_hours IS NOT NULL
)
SELECT occupancy_id, location_id, vehicle_id, end_time,
       CAST(date_sub('minute', end_time, TIMESTAMP '2024-07-01 00:00:00') AS BIGINT) AS overdue_minutes
FROM ends WHERE end_time < TIMESTAMP '2024-07-01 00:00:00'
