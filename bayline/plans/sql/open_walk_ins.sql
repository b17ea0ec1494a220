-- Open stays at 2024-07-01 00:00 with owner, bay, car park, end time and minutes left.
WITH st AS (SELECT DISTINCT * FROM parking_occupancy WHERE time_out IS NULL)
SELECT st.occupancy_id, v.user_id, st.reference_number, st.time_in, s.space_number,
       l.name AS location_name, l.code AS location_code, l.hourly_rate,
       st.time_in + to_hours(l.max_stay_hours) AS end_time,
       CASE WHEN l.max_stay_hours IS NULL THEN NULL
            ELSE CAST(greatest(0, l.max_stay_hours * 60
                                  - date_sub('minute', st.time_in, TIMESTAMP '2024-07-01 00:00:00')) AS BIGINT)
       END AS remaining_minutes
FROM st
JOIN driver_vehicles v ON v.vehicle_id = st.vehicle_id
JOIN parking_spaces s ON s.space_id = st.space_id
JOIN parking_locations l ON l.location_id = s.location_id
