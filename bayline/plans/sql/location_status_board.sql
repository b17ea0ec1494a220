-- Every car park with available bays, occupancy percentage, status, reason and last update.
WITH open_bays AS (
    SELECT DISTINCT space_id FROM parking_occupancy WHERE time_out IS NULL
), occupied AS (
    SELECT s.location_id, count(*) AS occupied
    FROM parking_spaces s LEFT JOIN open_bays o ON o.space_id = s.space_id
    WHERE s.is_disabled = false AND (coalesce(s.is_reserved, false) OR o.space_id IS NOT NULL)
    GROUP BY s.location_id
)
SELECT l.location_id, l.name, l.code, l.total_spaces,
       CAST(l.total_spaces - coalesce(o.occupied, 0) AS BIGINT) AS available_spaces,
       CASE WHEN l.total_spaces = 0 THEN NULL
            ELSE CAST(floor(CAST(coalesce(o.occupied, 0) AS DOUBLE) / l.total_spaces * 100 + 0.5) AS BIGINT)
       END AS occupancy_percentage,
       CASE WHEN l.disabled THEN 'Closed' ELSE 'Open' END AS status,
       l.disabled_reason AS reason,
       l.updated_at AS last_updated
FROM parking_locations l LEFT JOIN occupied o ON o.location_id = l.location_id
