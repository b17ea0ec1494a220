-- Rows read, repeated rows, null keys and out-of-domain values per table.
SELECT 'users' AS table_name, r.rule, CAST(r.v AS BIGINT) AS violations FROM (
    SELECT count(*) AS total, count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, full_name, phone_number, email, password_hash, user_type, mailing_list, created_at, updated_at FROM users)) AS repeated,
           count(*) FILTER (WHERE user_id IS NULL) AS null_key, coalesce(sum(CASE WHEN user_type IS NOT NULL AND user_type NOT IN ('admin', 'driver') THEN 1 ELSE 0 END + CASE WHEN mailing_list IS NOT NULL AND mailing_list NOT IN ('Yes', 'No') THEN 1 ELSE 0 END), 0) AS bad_enum FROM users
) s, LATERAL (VALUES ('rows', s.total), ('repeated', s.repeated), ('null_key', s.null_key), ('bad_enum', s.bad_enum)) r(rule, v)
UNION ALL
SELECT 'driver_vehicles' AS table_name, r.rule, CAST(r.v AS BIGINT) AS violations FROM (
    SELECT count(*) AS total, count(*) - (SELECT count(*) FROM (SELECT DISTINCT vehicle_id, user_id, license_plate, created_at FROM driver_vehicles)) AS repeated,
           count(*) FILTER (WHERE vehicle_id IS NULL) AS null_key, coalesce(sum(0), 0) AS bad_enum FROM driver_vehicles
) s, LATERAL (VALUES ('rows', s.total), ('repeated', s.repeated), ('null_key', s.null_key), ('bad_enum', s.bad_enum)) r(rule, v)
UNION ALL
SELECT 'feedback' AS table_name, r.rule, CAST(r.v AS BIGINT) AS violations FROM (
    SELECT count(*) AS total, count(*) - (SELECT count(*) FROM (SELECT DISTINCT feedback_id, user_id, email, message, status, created_at, updated_at FROM feedback)) AS repeated,
           count(*) FILTER (WHERE feedback_id IS NULL) AS null_key, coalesce(sum(CASE WHEN status IS NOT NULL AND status NOT IN ('new', 'in_progress', 'resolved') THEN 1 ELSE 0 END), 0) AS bad_enum FROM feedback
) s, LATERAL (VALUES ('rows', s.total), ('repeated', s.repeated), ('null_key', s.null_key), ('bad_enum', s.bad_enum)) r(rule, v)
UNION ALL
SELECT 'parking_locations' AS table_name, r.rule, CAST(r.v AS BIGINT) AS violations FROM (
    SELECT count(*) AS total, count(*) - (SELECT count(*) FROM (SELECT DISTINCT location_id, name, code, total_spaces, disabled, disabled_reason, hourly_rate, max_stay_hours, created_at, updated_at FROM parking_locations)) AS repeated,
           count(*) FILTER (WHERE location_id IS NULL) AS null_key, coalesce(sum(0), 0) AS bad_enum FROM parking_locations
) s, LATERAL (VALUES ('rows', s.total), ('repeated', s.repeated), ('null_key', s.null_key), ('bad_enum', s.bad_enum)) r(rule, v)
UNION ALL
SELECT 'parking_spaces' AS table_name, r.rule, CAST(r.v AS BIGINT) AS violations FROM (
    SELECT count(*) AS total, count(*) - (SELECT count(*) FROM (SELECT DISTINCT space_id, location_id, space_number, is_disabled, is_reserved, reserved_until, special_type FROM parking_spaces)) AS repeated,
           count(*) FILTER (WHERE space_id IS NULL) AS null_key, coalesce(sum(CASE WHEN special_type IS NOT NULL AND special_type NOT IN ('standard', 'disabled', 'electric', 'family', 'visitor') THEN 1 ELSE 0 END), 0) AS bad_enum FROM parking_spaces
) s, LATERAL (VALUES ('rows', s.total), ('repeated', s.repeated), ('null_key', s.null_key), ('bad_enum', s.bad_enum)) r(rule, v)
UNION ALL
SELECT 'parking_occupancy' AS table_name, r.rule, CAST(r.v AS BIGINT) AS violations FROM (
    SELECT count(*) AS total, count(*) - (SELECT count(*) FROM (SELECT DISTINCT occupancy_id, space_id, vehicle_id, time_in, time_out, payment_status, amount_paid, reference_number FROM parking_occupancy)) AS repeated,
           count(*) FILTER (WHERE occupancy_id IS NULL) AS null_key, coalesce(sum(CASE WHEN payment_status IS NOT NULL AND payment_status NOT IN ('unpaid', 'paid', 'free') THEN 1 ELSE 0 END), 0) AS bad_enum FROM parking_occupancy
) s, LATERAL (VALUES ('rows', s.total), ('repeated', s.repeated), ('null_key', s.null_key), ('bad_enum', s.bad_enum)) r(rule, v)
UNION ALL
SELECT 'parking_reservations' AS table_name, r.rule, CAST(r.v AS BIGINT) AS violations FROM (
    SELECT count(*) AS total, count(*) - (SELECT count(*) FROM (SELECT DISTINCT reservation_id, user_id, vehicle_id, location_id, space_id, space_number, start_time, end_time, amount_paid, reference_number, payment_status FROM parking_reservations)) AS repeated,
           count(*) FILTER (WHERE reservation_id IS NULL) AS null_key, coalesce(sum(CASE WHEN payment_status IS NOT NULL AND payment_status NOT IN ('unpaid', 'paid') THEN 1 ELSE 0 END), 0) AS bad_enum FROM parking_reservations
) s, LATERAL (VALUES ('rows', s.total), ('repeated', s.repeated), ('null_key', s.null_key), ('bad_enum', s.bad_enum)) r(rule, v)
