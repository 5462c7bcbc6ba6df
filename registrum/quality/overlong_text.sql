WITH texts (table_name, row_id, column_name, content, max_length) AS (
    SELECT 'user_account', user_id, 'login', login, 50 FROM user_account
    UNION SELECT 'user_account', user_id, 'password_hash', password_hash, 255 FROM user_account
    UNION SELECT 'user_account', user_id, 'fio', fio, 150 FROM user_account
    UNION SELECT 'user_account', user_id, 'phone', phone, 30 FROM user_account
    UNION SELECT 'user_account', user_id, 'email', email, 254 FROM user_account
    UNION SELECT 'user_account', user_id, 'staff_position', staff_position, 80 FROM user_account
    UNION SELECT 'user_account', user_id, 'qualification', qualification, 60 FROM user_account
    UNION SELECT 'course', course_id, 'course_name', course_name, 150 FROM course
    UNION SELECT 'course', course_id, 'direction', direction, 60 FROM course
    UNION SELECT 'study_group', group_id, 'group_name', group_name, 50 FROM study_group
    UNION SELECT 'classroom', classroom_id, 'room_number', room_number, 20 FROM classroom
    UNION SELECT
        'exam_grade', grade_id, 'certificate.certificate_number', certificate.certificate_number, 30
    FROM exam_grade
)
SELECT table_name, row_id, column_name, length(content)::int AS text_length, max_length
FROM texts
WHERE length(content) > max_length
