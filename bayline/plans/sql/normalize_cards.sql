-- Card fields formatted as typed.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), p AS (
    SELECT seq, CASE WHEN is_obj THEN json_extract_string(body, '$.card_number') END AS card_number, CASE WHEN is_obj THEN json_extract_string(body, '$.card_expiry') END AS card_expiry, CASE WHEN is_obj THEN json_extract_string(body, '$.card_cvv') END AS card_cvv
    FROM req WHERE method = 'POST' AND path = '/api/payment/process'
), d AS (
    SELECT seq, substr(regexp_replace(card_number, '[^0-9]', '', 'g'), 1, 16) AS n,
           substr(regexp_replace(card_expiry, '[^0-9]', '', 'g'), 1, 4) AS e,
           substr(regexp_replace(card_cvv, '[^0-9]', '', 'g'), 1, 4) AS c
    FROM p
)
SELECT seq,
       CASE WHEN n IS NULL THEN NULL
            ELSE concat_ws(' ', substr(n, 1, 4), nullif(substr(n, 5, 4), ''), nullif(substr(n, 9, 4), ''),
                           nullif(substr(n, 13, 4), '')) END AS card_number,
       CASE WHEN length(e) > 2 THEN substr(e, 1, 2) || '/' || substr(e, 3, 2) ELSE e END AS card_expiry,
       c AS card_cvv
FROM d
