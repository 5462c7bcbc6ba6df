SELECT *
FROM (
    SELECT DISTINCT
        printf('CERT-%06d', grade_id) AS certificate_number, grade_id, student_user_id, course_id,
        NULL::bigint AS program_id, TIMESTAMP '2026-07-01' AS issued_at
    FROM exam_grade
    WHERE passed
) due
WHERE NOT EXISTS (FROM exam_grade g WHERE g.certificate.certificate_number = due.certificate_number)
