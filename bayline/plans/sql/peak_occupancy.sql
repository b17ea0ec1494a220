-- Most bays in use at once per car park and day, counted at every arrival and at midnight.
WITH stays AS (
    SELECT space_id, time_in, coalesce(time_out, TIMESTAMP '9999-01-01') AS until FROM parking_occupancy
    UNION SELECT space_id, time_in, coalesce(time_out, TIMESTAMP '9999-01-01') FROM booked_stays
), located AS (
    SELECT s.*, b.location_id FROM stays s JOIN parking_spaces b USING (space_id)
    WHERE b.is_disabled = false AND s.until > s.time_in
), days AS (
    SELECT CAST(unnest(generate_series(date_trunc('day', min(time_in)), date_trunc('day', max(time_in)), INTERVAL 1 DAY)) AS TIMESTAMP) AS moment
    FROM stays
), moments AS (
    SELECT l.location_id, d.moment FROM parking_locations l, days d
    UNION SELECT location_id, time_in FROM located
), counted AS (
    SELECT m.location_id, m.moment, count(DISTINCT s.space_id) AS in_use
    FROM moments m LEFT JOIN located s ON s.location_id = m.location_id AND s.time_in <= m.moment AND s.until > m.moment
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, CAST(moment AS DATE) ORDER BY in_use DESC, moment) AS n FROM counted
)
SELECT location_id, CAST(moment AS DATE) AS day, in_use AS peak, CASE WHEN in_use > 0 THEN moment END AS peak_at
FROM ranked WHERE n = 1 AND location_id IN (SELECT location_id FROM parking_locations)
