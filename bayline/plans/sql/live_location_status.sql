-- The status board over the snapshot merged with the whole change feed.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY occupancy_id ORDER BY change_seq DESC) AS rn FROM stay_changes
    ) WHERE rn = 1
), snap AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY occupancy_id
                                     ORDER BY time_out IS NOT NULL DESC, time_out DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM parking_occupancy)
    ) WHERE rn = 1
), merged AS (
    SELECT occupancy_id, space_id, vehicle_id, time_in, time_out, payment_status, amount_paid, reference_number
    FROM snap WHERE occupancy_id NOT IN (SELECT occupancy_id FROM latest)
    UNION ALL
    SELECT occupancy_id, space_id, vehicle_id, time_in, time_out, payment_status, amount_paid, reference_number
    FROM latest
),
open_bays AS (SELECT DISTINCT space_id FROM merged WHERE time_out IS NULL),
occupied AS (
    SELECT s.location_id, count(*) AS occupied
    FROM parking_spaces s LEFT JOIN open_bays o ON o.space_id = s.space_id
    WHERE s.is_disabled = false AND (coalesce(s.is_reserved, false) OR o.space_id IS NOT NULL)
    GROUP BY s.location_id
)
SELECT l.location_id, CAST(l.total_spaces - coalesce(o.occupied, 0) AS BIGINT) AS available_spaces,
       CASE WHEN l.total_spaces = 0 THEN NULL
            ELSE CAST(floor(CAST(coalesce(o.occupied, 0) AS DOUBLE) / l.total_spaces * 100 + 0.5) AS BIGINT)
       END AS occupancy_percentage,
       CASE WHEN l.disabled THEN 'Closed' ELSE 'Open' END AS status
FROM parking_locations l LEFT JOIN occupied o ON o.location_id = l.location_id
