WITH
-- include sources/csv_records
SELECT
    line_id, file_kind, user_id, fio, phone, email, work_start_date, qualification, interests,
    staff_position, group_id
FROM csv_record
WHERE file_kind IN ('teacher', 'admin_staff', 'student') AND readable
