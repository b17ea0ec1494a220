-- In-service bays without an open stay, with their class.
SELECT s.space_id, s.location_id, s.space_number, s.special_type = 'disabled' AS accessible
FROM parking_spaces s
WHERE s.is_disabled = false
  AND s.space_id NOT IN (SELECT space_id FROM parking_occupancy WHERE time_out IS NULL)
