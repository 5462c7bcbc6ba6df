WITH
-- include sources/csv_records
SELECT
    row_number() OVER (ORDER BY user_id) AS enrollment_id,
    user_id AS student_id,
    arg_min(group_id, line_id) AS group_id,
    TIMESTAMP '2026-07-01' AS start_at,
    NULL::timestamp AS end_at
FROM csv_record
WHERE file_kind = 'student' AND sound
GROUP BY user_id
