-- Car parks ordered by name with the driver label.
SELECT location_id,
       name || ' (' || code || ')' || CASE WHEN disabled THEN ' - Temporarily unavailable' ELSE '' END AS label,
       CAST(row_number() OVER (ORDER BY lower(name), location_id) AS BIGINT) AS position
FROM parking_locations
