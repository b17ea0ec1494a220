-- Saved cards not removed by 2024-07-01 00:00, masked.
SELECT card_key, user_id, '**** **** **** ' || last4 AS masked, coalesce(upper(card_type), 'UNKNOWN') AS brand,
       coalesce(lower(card_type) IN ('visa', 'mastercard', 'amex', 'discover'), false) AS known, expiry
FROM saved_cards
WHERE removed_at IS NULL OR removed_at > TIMESTAMP '2024-07-01 00:00:00'
