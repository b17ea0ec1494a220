-- Car parks as written and read back: unchanged.
SELECT * FROM parking_locations
