-- Stays per car park and hour, else day, else month, in groups of ten vehicles or more.
WITH stays AS (
    SELECT DISTINCT 0 AS booked, occupancy_id AS id, space_id, vehicle_id, time_in FROM parking_occupancy
    UNION ALL SELECT DISTINCT 1, booked_stay_id, space_id, vehicle_id, time_in FROM booked_stays
), located AS (
    SELECT s.*, b.location_id FROM stays s JOIN parking_spaces b USING (space_id)
), by_hour AS (
    SELECT location_id, date_trunc('hour', time_in) AS starts, count(*) AS stays, count(DISTINCT vehicle_id) AS vehicles
    FROM located GROUP BY ALL HAVING count(DISTINCT vehicle_id) >= 10
), after_hours AS (
    SELECT * FROM located l WHERE NOT EXISTS (
        SELECT 1 FROM by_hour h WHERE h.location_id = l.location_id AND h.starts = date_trunc('hour', l.time_in))
), by_day AS (
    SELECT location_id, date_trunc('day', time_in) AS starts, count(*) AS stays, count(DISTINCT vehicle_id) AS vehicles
    FROM after_hours GROUP BY ALL HAVING count(DISTINCT vehicle_id) >= 10
), after_days AS (
    SELECT * FROM after_hours l WHERE NOT EXISTS (
        SELECT 1 FROM by_day d WHERE d.location_id = l.location_id AND d.starts = date_trunc('day', l.time_in))
), by_month AS (
    SELECT location_id, date_trunc('month', time_in) AS starts, count(*) AS stays, count(DISTINCT vehicle_id) AS vehicles
    FROM after_days GROUP BY ALL HAVING count(DISTINCT vehicle_id) >= 10
)
SELECT location_id, 'hour' AS period, CAST(starts AS TIMESTAMP) AS starts, stays, vehicles FROM by_hour
UNION ALL SELECT location_id, 'day', CAST(starts AS TIMESTAMP), stays, vehicles FROM by_day
UNION ALL SELECT location_id, 'month', CAST(starts AS TIMESTAMP), stays, vehicles FROM by_month
