WITH grade AS (SELECT DISTINCT * FROM exam_grade),
paid AS (SELECT DISTINCT * FROM payment),
mention (user_id, blocker) AS (
    SELECT teacher_id, 'teacher_course.teacher_id' FROM (SELECT DISTINCT * FROM teacher_course)
    UNION ALL SELECT curator_staff_id, 'study_group.curator_staff_id' FROM study_group
    UNION ALL SELECT curator_teacher_id, 'study_group.curator_teacher_id' FROM study_group
    UNION ALL SELECT student_id, 'enrollment.student_id' FROM enrollment
    UNION ALL SELECT teacher_id, 'schedule_item.teacher_id' FROM schedule_item
    UNION ALL SELECT student_id, 'payment.student_id' FROM paid
    UNION ALL SELECT teacher_id, 'payment.teacher_id' FROM paid
    UNION ALL SELECT accepted_by_staff_user_id, 'payment.accepted_by_staff_user_id' FROM paid
    UNION ALL SELECT student_user_id, 'entrance_exam.student_user_id' FROM entrance_exam
    UNION ALL SELECT student_user_id, 'exam_grade.student_user_id' FROM grade
    UNION ALL SELECT examiner_teacher_id, 'exam_grade.examiner_teacher_id' FROM grade
    UNION ALL SELECT user_id, unnest(['user_account.workslots' FOR w IN workslots])
    FROM user_account
    UNION ALL SELECT user_id, unnest(['user_account.acks' FOR a IN acks]) FROM user_account
)
SELECT user_id, coalesce(m.blocker, 'none') AS blocker, count(m.blocker) AS blocking_rows
FROM user_account
LEFT JOIN mention m USING (user_id)
WHERE NOT is_active
GROUP BY ALL
