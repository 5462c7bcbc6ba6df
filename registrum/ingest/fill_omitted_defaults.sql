WITH
-- include sources/csv_records
SELECT
    line_id, user_id,
    if('is_active' IN heading, is_active, true) AS is_active,
    if('created_at' IN heading, created_at, TIMESTAMP '2026-07-01') AS created_at,
    last_login_at,
    NOT list_has_all(heading, ['is_active', 'created_at']) AS defaulted
FROM csv_record
WHERE file_kind = 'account' AND readable
