WITH
-- include derive/examiner_panels
SELECT
    f.grade_id AS failed_grade_id,
    (SELECT max(grade_id) FROM exam_grade) + row_number() OVER (ORDER BY s, f.grade_id) AS grade_id,
    student_user_id, course_id,
    (70 + (s % 31 + 31) % 31)::smallint AS grade_value,
    true AS passed,
    ids[(((s + course_id) % n + n) % n)::bigint + 1] AS grade_examiner_id,
    ids[(((s + 3) % n + n) % n)::bigint + 1] AS retake_examiner_id,
    if(n IS NULL, (FROM substitute), NULL) AS substitute_teacher_id,
    TIMESTAMP '2026-06-26' AS exam_date,
    TIMESTAMP '2026-06-27' AS taken_at,
    1::smallint AS attempt_no,
    true AS is_free,
    0::decimal(10, 2) AS fee,
    'NOT_REQUIRED' AS pay_status
FROM (SELECT DISTINCT *, student_user_id::hugeint AS s FROM exam_grade WHERE NOT passed) f
LEFT JOIN panel USING (course_id)
