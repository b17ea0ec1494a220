-- Final state of each car park touched by an applied status action.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), c AS (
    SELECT seq, CAST(regexp_extract(path, '^/api/admin/locations/([0-9]+)/status$', 1) AS BIGINT) AS location_id,
           CASE WHEN is_obj THEN json_extract_string(body, '$.action') END AS action, CASE WHEN is_obj THEN json_extract_string(body, '$.reason') END AS reason, CASE WHEN is_obj THEN json_extract_string(body, '$.notes') END AS notes, CASE WHEN is_obj THEN json_extract_string(body, '$.event_name') END AS event_name
    FROM req WHERE method = 'PUT' AND regexp_matches(path, '^/api/admin/locations/[0-9]+/status$')
), n AS (
    SELECT *, CASE WHEN nullif(event_name, '') IS NOT NULL
                   THEN 'Event: ' || event_name || '. ' || coalesce(nullif(notes, ''), '') ELSE nullif(notes, '') END AS n
    FROM c
), s AS (
    SELECT seq, location_id,
           CASE action WHEN 'close' THEN true WHEN 'event' THEN false WHEN 'maintenance' THEN true
                       WHEN 'open' THEN false END AS disabled,
           CASE action
               WHEN 'close' THEN coalesce(nullif(reason, ''), 'Administrative closure')
                                 || CASE WHEN n IS NOT NULL THEN ' (' || n || ')' ELSE '' END
               WHEN 'event' THEN 'Event access only' || CASE WHEN n IS NOT NULL THEN ': ' || n ELSE '' END
               WHEN 'maintenance' THEN 'Maintenance: ' || coalesce(n, 'Scheduled maintenance')
           END AS disabled_reason
    FROM n
), applied AS (
    SELECT * FROM s WHERE disabled IS NOT NULL AND location_id IN (SELECT location_id FROM parking_locations)
)
SELECT a.location_id, a.disabled, a.disabled_reason, a.seq AS last_seq
FROM applied a
WHERE a.seq = (SELECT max(b.seq) FROM applied b WHERE b.location_id = a.location_id)
