-- Occupied and available bays per car park at every hour of the stays' span.
WITH st AS (
    SELECT DISTINCT * FROM parking_occupancy WHERE time_out IS NULL OR time_out >= time_in
), span AS (
    SELECT date_trunc('hour', min(time_in)) AS h0, date_trunc('hour', max(time_in)) AS h1 FROM parking_occupancy
), hours AS (
    SELECT unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM span
), grid AS (
    SELECT l.location_id, l.total_spaces, h.hour FROM parking_locations l CROSS JOIN hours h
), stays AS (
    SELECT st.space_id, s.location_id, st.time_in, coalesce(st.time_out, TIMESTAMP '9999-12-31 00:00:00') AS time_out
    FROM st JOIN parking_spaces s ON s.space_id = st.space_id WHERE s.is_disabled = false
), occ AS (
    SELECT g.location_id, g.hour, count(DISTINCT x.space_id) AS n
    FROM grid g JOIN stays x ON x.location_id = g.location_id AND x.time_in <= g.hour AND x.time_out > g.hour
    GROUP BY g.location_id, g.hour
)
SELECT g.location_id, g.hour, CAST(coalesce(o.n, 0) AS BIGINT) AS occupied,
       CAST(g.total_spaces - coalesce(o.n, 0) AS BIGINT) AS available
FROM grid g LEFT JOIN occ o ON o.location_id = g.location_id AND o.hour = g.hour
