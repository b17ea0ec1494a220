-- Plates upper-cased, cut to A-Z, 0-9 and single spaces, and their validity.
WITH c AS (
    SELECT vehicle_id,
           trim(regexp_replace(regexp_replace(upper(license_plate), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')) AS clean_plate
    FROM driver_vehicles
)
SELECT vehicle_id, clean_plate, coalesce(length(clean_plate) BETWEEN 2 AND 8, false) AS valid FROM c
