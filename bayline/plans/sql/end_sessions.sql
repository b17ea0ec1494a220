-- Outcome per reference named by an end-session request at 2024-07-01 00:00.
WITH refs AS (
    SELECT DISTINCT regexp_extract(path, '^/api/parking/sessions/([^/]+)/end$', 1) AS reference_number
    FROM request_log WHERE method = 'POST' AND regexp_matches(path, '^/api/parking/sessions/[^/]+/end$')
), open_rows AS (
    SELECT reference_number, count(*) AS n
    FROM (SELECT DISTINCT * FROM parking_occupancy WHERE time_out IS NULL) GROUP BY reference_number
)
SELECT r.reference_number, CASE WHEN o.n = 1 THEN 'ended' ELSE 'no_match' END AS outcome,
       CASE WHEN o.n = 1 THEN TIMESTAMP '2024-07-01 00:00:00' END AS time_out
FROM refs r LEFT JOIN open_rows o ON o.reference_number = r.reference_number
