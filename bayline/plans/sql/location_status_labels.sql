-- Admin label, restriction text and availability text per car park.
WITH open_bays AS (
    SELECT DISTINCT space_id FROM parking_occupancy WHERE time_out IS NULL
), occupied AS (
    SELECT s.location_id, count(*) AS occupied
    FROM parking_spaces s LEFT JOIN open_bays o ON o.space_id = s.space_id
    WHERE s.is_disabled = false AND (coalesce(s.is_reserved, false) OR o.space_id IS NOT NULL)
    GROUP BY s.location_id
), board AS (
    SELECT l.location_id, l.disabled, l.disabled_reason,
           l.total_spaces - coalesce(o.occupied, 0) AS available,
           CASE WHEN l.total_spaces = 0 THEN NULL
                ELSE CAST(floor(CAST(coalesce(o.occupied, 0) AS DOUBLE) / l.total_spaces * 100 + 0.5) AS BIGINT)
           END AS pct
    FROM parking_locations l LEFT JOIN occupied o ON o.location_id = l.location_id
)
SELECT location_id,
       CASE WHEN disabled AND contains(coalesce(disabled_reason, ''), 'Event') THEN 'Event Only'
            WHEN disabled THEN 'Closed' ELSE 'Open' END AS label,
       CASE WHEN disabled THEN coalesce(nullif(disabled_reason, ''), 'Administrative closure') ELSE 'None' END AS restrictions,
       CAST(available AS VARCHAR) || ' (' || coalesce(CAST(pct AS VARCHAR), 'N/A') || '%)' AS availability
FROM board
