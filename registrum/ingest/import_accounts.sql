WITH
-- include sources/csv_records
SELECT
    line_id, user_id, login, password_hash, role AS account_role, is_active, created_at,
    last_login_at
FROM csv_record
WHERE file_kind = 'account' AND readable
