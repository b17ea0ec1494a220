-- Each walk-in stay of a known vehicle with owner, car park and cost.
WITH history AS (
    SELECT st.occupancy_id, v.user_id, st.time_in AS entry_time, st.time_out AS exit_time, l.name AS location,
           st.amount_paid AS cost
    FROM (SELECT DISTINCT * FROM parking_occupancy) st
    JOIN driver_vehicles v ON v.vehicle_id = st.vehicle_id
    LEFT JOIN parking_spaces s ON s.space_id = st.space_id
    LEFT JOIN parking_locations l ON l.location_id = s.location_id
)
SELECT * FROM history
