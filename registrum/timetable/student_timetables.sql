WITH
-- include sources/current_version
SELECT
    student_id, schedule_item_id, group_id, day_of_week, pair_no,
    course_name, fio AS teacher_fio, room_number,
    count(*) OVER (PARTITION BY student_id, day_of_week, pair_no) > 1 AS clashes
FROM current_lesson
SEMI JOIN study_group USING (group_id, academic_year, semester)
JOIN (SELECT DISTINCT student_id, group_id FROM enrollment WHERE end_at IS NULL) USING (group_id)
LEFT JOIN course USING (course_id)
LEFT JOIN teacher USING (teacher_id)
LEFT JOIN classroom USING (classroom_id)
