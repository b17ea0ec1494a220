-- Stays of a vehicle less than half an hour apart, joined into visits.
WITH stays AS (
    SELECT DISTINCT 0 AS booked, occupancy_id AS id, vehicle_id, space_id, time_in, time_out FROM parking_occupancy
    UNION ALL SELECT DISTINCT 1, booked_stay_id, vehicle_id, space_id, time_in, time_out FROM booked_stays
), ended AS (
    SELECT *, greatest(time_in, coalesce(time_out, time_in)) AS until FROM stays
), opened AS (
    SELECT *, max(until) OVER (PARTITION BY vehicle_id ORDER BY time_in, until, booked, id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM ended
), numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR time_in >= before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_id ORDER BY time_in, until, booked, id) AS visit
    FROM opened
)
SELECT n.vehicle_id, min(n.time_in) AS visit_start, max(n.until) AS visit_end, count(*) AS stays,
       count(DISTINCT b.location_id) AS car_parks, bool_or(n.time_out IS NULL) AS still_open
FROM numbered n LEFT JOIN parking_spaces b USING (space_id)
GROUP BY n.vehicle_id, n.visit
