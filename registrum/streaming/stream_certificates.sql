SELECT DISTINCT grade_id, certificate_number, due.student_user_id, fio, course_name, exam_date
FROM (
-- include derive/issue_certificates
) due
JOIN course USING (course_id)
JOIN user_account ON user_id = due.student_user_id AND account_role = 'STUDENT' AND fio IS NOT NULL
JOIN exam_grade USING (grade_id)
