-- Per booking named by a payment: paid, declined or no_match.
WITH r AS (
    SELECT DISTINCT seq, received_at, method, path, body FROM request_log
), req AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM r
), p AS (
    SELECT seq, CASE WHEN is_obj THEN json_extract_string(body, '$.reservation_id') END AS reservation_id, CASE WHEN is_obj THEN json_extract_string(body, '$.card_number') END AS card_number, CASE WHEN is_obj THEN json_extract_string(body, '$.card_expiry') END AS card_expiry, CASE WHEN is_obj THEN json_extract_string(body, '$.card_cvv') END AS card_cvv, CASE WHEN is_obj THEN json_extract_string(body, '$.card_name') END AS card_name
    FROM req WHERE method = 'POST' AND path = '/api/payment/process'
), pd AS (
    SELECT *, regexp_replace(coalesce(card_number, ''), '[^0-9]', '', 'g') AS d FROM p
), checked AS (
    SELECT *, coalesce(d <> '' AND list_sum(list_transform(range(length(d)), lambda i:
        CASE WHEN i % 2 = 1
             THEN (CASE WHEN 2 * CAST(substr(d, length(d) - i, 1) AS INTEGER) > 9
                        THEN 2 * CAST(substr(d, length(d) - i, 1) AS INTEGER) - 9
                        ELSE 2 * CAST(substr(d, length(d) - i, 1) AS INTEGER) END)
             ELSE CAST(substr(d, length(d) - i, 1) AS INTEGER) END)) % 10 = 0, false) AS luhn_ok,
           coalesce(reservation_id, '') <> '' AND coalesce(card_number, '') <> '' AND coalesce(card_expiry, '') <> ''
           AND coalesce(card_cvv, '') <> '' AND coalesce(card_name, '') <> '' AS required_ok
    FROM pd
), named AS (
    SELECT TRY_CAST(reservation_id AS BIGINT) AS reservation_id, bool_or(luhn_ok AND required_ok) AS any_valid
    FROM checked WHERE TRY_CAST(reservation_id AS BIGINT) IS NOT NULL GROUP BY 1
)
SELECT n.reservation_id,
       CASE WHEN n.reservation_id NOT IN (SELECT reservation_id FROM parking_reservations) THEN 'no_match'
            WHEN n.any_valid THEN 'paid' ELSE 'declined' END AS outcome
FROM named n
