-- Total and available bays for every open car park.
WITH open_bays AS (
    SELECT DISTINCT space_id FROM parking_occupancy WHERE time_out IS NULL
), occupied AS (
    SELECT s.location_id, count(*) AS occupied
    FROM parking_spaces s LEFT JOIN open_bays o ON o.space_id = s.space_id
    WHERE s.is_disabled = false AND (coalesce(s.is_reserved, false) OR o.space_id IS NOT NULL)
    GROUP BY s.location_id
)
SELECT l.location_id, l.total_spaces, CAST(l.total_spaces - coalesce(o.occupied, 0) AS BIGINT) AS available_spaces
FROM parking_locations l LEFT JOIN occupied o ON o.location_id = l.location_id
WHERE l.disabled = false
