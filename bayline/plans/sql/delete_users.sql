-- Outcome per user named by a delete request, with vehicles removed and feedback unlinked.
WITH ids AS (
    SELECT DISTINCT CAST(regexp_extract(path, '^/api/admin/users/([0-9]+)$', 1) AS BIGINT) AS user_id
    FROM request_log WHERE method = 'DELETE' AND regexp_matches(path, '^/api/admin/users/[0-9]+$')
), verdict AS (
    SELECT i.user_id,
           CASE WHEN i.user_id NOT IN (SELECT user_id FROM users) THEN 'not_found'
                WHEN EXISTS (SELECT 1 FROM parking_occupancy o JOIN driver_vehicles v ON v.vehicle_id = o.vehicle_id
                             WHERE v.user_id = i.user_id)
                  OR EXISTS (SELECT 1 FROM parking_reservations r WHERE r.user_id = i.user_id)
                  OR EXISTS (SELECT 1 FROM parking_reservations r JOIN driver_vehicles v ON v.vehicle_id = r.vehicle_id
                             WHERE v.user_id = i.user_id)
                THEN 'blocked' ELSE 'deleted' END AS outcome
    FROM ids i
)
SELECT user_id, outcome,
       CAST(CASE WHEN outcome = 'deleted' THEN (SELECT count(*) FROM driver_vehicles v WHERE v.user_id = verdict.user_id)
                 ELSE 0 END AS BIGINT) AS vehicles_removed,
       CAST(CASE WHEN outcome = 'deleted' THEN (SELECT count(*) FROM feedback f WHERE f.user_id = verdict.user_id)
                 ELSE 0 END AS BIGINT) AS feedback_unlinked
FROM verdict
