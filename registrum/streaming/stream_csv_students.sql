WITH
-- include sources/csv_records
SELECT
    user_id, line_id, fio, group_id, phone, email,
    count(*) OVER (PARTITION BY user_id) AS record_count
FROM csv_record
WHERE file_kind = 'student' AND sound
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
