-- Accounts added, deleted or changed since the earlier extract, and the columns that differ.
WITH compared AS (
    SELECT coalesce(n.user_id, o.user_id) AS user_id,
           CASE WHEN o.user_id IS NULL THEN 'insert' WHEN n.user_id IS NULL THEN 'delete' ELSE 'update' END AS change,
           list_filter([CASE WHEN o.full_name IS DISTINCT FROM n.full_name THEN 'full_name' END,
           CASE WHEN o.phone_number IS DISTINCT FROM n.phone_number THEN 'phone_number' END,
           CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
           CASE WHEN o.password_hash IS DISTINCT FROM n.password_hash THEN 'password_hash' END,
           CASE WHEN o.user_type IS DISTINCT FROM n.user_type THEN 'user_type' END,
           CASE WHEN o.mailing_list IS DISTINCT FROM n.mailing_list THEN 'mailing_list' END,
           CASE WHEN o.created_at IS DISTINCT FROM n.created_at THEN 'created_at' END,
           CASE WHEN o.updated_at IS DISTINCT FROM n.updated_at THEN 'updated_at' END], lambda c: c IS NOT NULL) AS differing
    FROM previous_users o FULL JOIN users n ON n.user_id = o.user_id
)
SELECT user_id, change, CASE WHEN change = 'update' THEN differing END AS changed_columns
FROM compared WHERE change <> 'update' OR len(differing) > 0
