SELECT
    'study_group' AS table_name, group_id AS row_id,
    if(curator_staff_id IS NULL, 'no_curator', 'two_curators') AS fault
FROM study_group WHERE (curator_staff_id IS NULL) = (curator_teacher_id IS NULL)
UNION ALL SELECT 'entrance_exam', entrance_exam_id, 'admitted_without_pass'
FROM entrance_exam WHERE admitted AND NOT passed
UNION ALL SELECT 'enrollment', enrollment_id, 'ends_before_start'
FROM enrollment WHERE end_at < start_at
UNION ALL SELECT 'course', course_id, 'requires_itself'
FROM course WHERE list_contains(prereq_course_ids, course_id)
