WITH ids (table_name, ids) AS (
    SELECT 'user_account', list(user_id) FROM user_account
    UNION ALL SELECT 'course', list(course_id) FROM course
    UNION ALL SELECT 'study_group', list(group_id) FROM study_group
    UNION ALL SELECT 'enrollment', list(enrollment_id) FROM enrollment
    UNION ALL SELECT 'classroom', list(classroom_id) FROM classroom
    UNION ALL SELECT 'schedule_version', list(schedule_version_id) FROM schedule_version
    UNION ALL SELECT 'schedule_item', list(schedule_item_id) FROM schedule_item
    UNION ALL SELECT 'payment', list(payment_id) FROM payment
    UNION ALL SELECT 'entrance_exam', list(entrance_exam_id) FROM entrance_exam
    UNION ALL SELECT 'exam_grade', list(grade_id) FROM exam_grade
)
SELECT
    table_name,
    coalesce(len(ids), 0) AS row_count,
    coalesce(len(list_distinct(ids)), 0) AS id_count,
    list_max(ids) AS max_id,
    coalesce(list_max(ids) + 1, 1) AS next_id
FROM ids
