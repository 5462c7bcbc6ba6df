WITH
-- include sources/csv_records
SELECT
    line_id, file_kind, file_name,
    CASE
        WHEN file_kind IN ('course', 'course_prereq') THEN course_id
        WHEN file_kind LIKE 'program%' THEN program_id
        WHEN file_kind = 'teacher_course' THEN teacher_id
        WHEN file_kind = 'study_group' THEN group_id
        ELSE user_id
    END AS row_id,
    coalesce(login, fio, name) AS display_name,
    coalesce(interests, note) AS free_text,
    email, phone,
    len(string_split(
        concat(
            login, password_hash, role, fio, qualification, interests, email, phone,
            staff_position, name, direction, note
        ),
        chr(10)
    )) - 1 AS line_breaks
FROM csv_record
JOIN csv_line USING (line_id, file_kind)
WHERE readable
