-- The occupancy snapshot with each changed stay at its latest delivered state.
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
)
SELECT * FROM merged
