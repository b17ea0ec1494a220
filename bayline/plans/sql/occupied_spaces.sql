-- In-service bays flagged reserved or holding an open stay.
SELECT s.space_id, s.location_id, s.space_number
FROM parking_spaces s
WHERE s.is_disabled = false
  AND (coalesce(s.is_reserved, false)
       OR s.space_id IN (SELECT space_id FROM parking_occupancy WHERE time_out IS NULL))
