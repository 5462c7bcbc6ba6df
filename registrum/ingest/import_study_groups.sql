WITH
-- include sources/csv_records
SELECT
    line_id, group_id, name AS group_name, academic_year, semester, capacity, course_id,
    program_id, curator_staff_id, curator_teacher_id
FROM csv_record
WHERE file_kind = 'study_group' AND sound
