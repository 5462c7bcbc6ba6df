WITH parents (parent, id) AS (
    SELECT 'role ' || account_role, user_id::varchar FROM user_account
    UNION SELECT 'course', course_id::varchar FROM course
    UNION SELECT 'program', unnest([p.program_id::varchar FOR p IN programs]) FROM course
    UNION SELECT 'group', group_id::varchar FROM study_group
    UNION SELECT 'version', schedule_version_id::varchar FROM schedule_version
    UNION SELECT 'room', classroom_id::varchar FROM classroom
    UNION SELECT 'lesson', schedule_item_id::varchar FROM schedule_item
    UNION SELECT 'offer', teacher_id || '/' || course_id FROM teacher_course
),
links (table_name, link) AS (
    SELECT 'user_account', unnest([
        ['acks', 'version', id::varchar]
        FOR id IN list_distinct([a.schedule_version_id FOR a IN acks])
    ]) FROM user_account
    UNION ALL SELECT 'course', unnest([
        ['prereq_course_ids', 'course', id::varchar] FOR id IN list_distinct(prereq_course_ids)
    ]) FROM course
    UNION ALL SELECT 'teacher_course', unnest([
        ['teacher_id', 'role TEACHER', teacher_id::varchar],
        ['course_id', 'course', course_id::varchar]
    ]) FROM (SELECT DISTINCT * FROM teacher_course)
    UNION ALL SELECT 'study_group', unnest([
        ['course_id', 'course', course_id::varchar],
        ['program_id', 'program', program_id::varchar],
        ['curator_staff_id', 'role ADMIN', curator_staff_id::varchar],
        ['curator_teacher_id', 'role TEACHER', curator_teacher_id::varchar]
    ]) FROM study_group
    UNION ALL SELECT 'enrollment', unnest([
        ['student_id', 'role STUDENT', student_id::varchar],
        ['group_id', 'group', group_id::varchar]
    ]) FROM enrollment
    UNION ALL SELECT 'schedule_item', unnest([
        ['schedule_version_id', 'version', schedule_version_id::varchar],
        ['group_id', 'group', group_id::varchar],
        ['teacher_id', 'role TEACHER', teacher_id::varchar],
        ['course_id', 'course', course_id::varchar],
        ['classroom_id', 'room', classroom_id::varchar],
        ['offer', 'offer', teacher_id || '/' || course_id]
    ]) FROM schedule_item
    UNION ALL SELECT 'payment', unnest([
        ['student_id', 'role STUDENT', student_id::varchar],
        ['accepted_by_staff_user_id', 'role ADMIN', accepted_by_staff_user_id::varchar],
        ['offer', 'offer', teacher_id || '/' || course_id]
    ]) FROM (SELECT DISTINCT * FROM payment)
    UNION ALL SELECT 'entrance_exam', unnest([
        ['student_user_id', 'role STUDENT', student_user_id::varchar],
        ['course_id', 'course', course_id::varchar],
        ['schedule_item_id', 'lesson', schedule_item_id::varchar]
    ]) FROM entrance_exam
    UNION ALL SELECT 'exam_grade', unnest([
        ['student_user_id', 'role STUDENT', student_user_id::varchar],
        ['course_id', 'course', course_id::varchar],
        ['examiner_teacher_id', 'role TEACHER', examiner_teacher_id::varchar]
    ]) FROM (SELECT DISTINCT * FROM exam_grade)
)
SELECT table_name, link[1] AS subject, link[3] AS missing_key, count(*) AS orphan_rows
FROM links
ANTI JOIN parents ON parent = link[2] AND id = link[3]
WHERE link[3] IS NOT NULL
GROUP BY ALL
