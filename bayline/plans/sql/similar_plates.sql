-- Pairs of registered plates one typing error apart, found by comparing all plates.
WITH plates AS (
    SELECT vehicle_id, user_id, regexp_replace(upper(license_plate), '[^A-Z0-9]', '', 'g') AS plate FROM driver_vehicles
), counts AS (
    SELECT plate, count(DISTINCT vehicle_id) AS vehicles FROM plates WHERE plate <> '' GROUP BY plate
)
SELECT a.plate, b.plate AS similar_plate, a.vehicles, b.vehicles AS similar_vehicles,
       EXISTS (SELECT 1 FROM plates x JOIN plates y USING (user_id) WHERE x.plate = a.plate AND y.plate = b.plate) AS same_owner
FROM counts a JOIN counts b ON a.plate < b.plate AND levenshtein(a.plate, b.plate) = 1
