WITH claims (table_name, key_name, key_value) AS (
    SELECT 'user_account', 'login', login FROM user_account
    UNION ALL SELECT 'user_account', 'account_role/email', account_role || '/' || email
    FROM user_account WHERE account_role IN ('TEACHER', 'ADMIN')
    UNION ALL SELECT 'course', 'course_name', course_name FROM course
    UNION ALL SELECT 'teacher_course', 'teacher_id/course_id', teacher_id || '/' || course_id
    FROM teacher_course
    UNION ALL SELECT 'study_group', 'group_name', group_name FROM study_group
    UNION ALL SELECT 'study_group', 'curator_teacher_id/academic_year/semester',
        curator_teacher_id || '/' || academic_year || '/' || semester
    FROM study_group
    UNION ALL SELECT 'classroom', 'room_number', room_number FROM classroom
    UNION ALL SELECT 'schedule_version', 'academic_year/semester/version_no',
        academic_year || '/' || semester || '/' || version_no
    FROM schedule_version
    UNION ALL SELECT 'payment', 'payment_id', payment_id::varchar FROM payment
    UNION ALL SELECT 'entrance_exam', 'student_user_id/course_id',
        student_user_id || '/' || course_id
    FROM entrance_exam
    UNION ALL SELECT 'exam_grade', 'grade_id', grade_id::varchar FROM exam_grade
    UNION ALL SELECT 'exam_grade', 'certificate_number', certificate.certificate_number
    FROM (SELECT DISTINCT * FROM exam_grade)
)
SELECT *, count(*) AS row_count
FROM claims WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
