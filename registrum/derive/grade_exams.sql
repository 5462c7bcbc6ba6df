WITH
-- include derive/examiner_panels
, enrolled AS (
    SELECT student_id AS student_user_id, course_id
    FROM enrollment JOIN study_group USING (group_id)
    WHERE end_at IS NULL
)
SELECT
    student_user_id, course_id,
    ids[(student_user_id % n + n) % n + 1] AS examiner_teacher_id,
    if(n IS NULL, (FROM substitute), NULL) AS substitute_teacher_id,
    exam_date, grade_value,
    grade_value >= 60 AS passed
FROM exam_grade
SEMI JOIN enrolled USING (student_user_id, course_id)
LEFT JOIN panel USING (course_id)
WHERE grade_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_user_id, course_id ORDER BY exam_date, grade_id) = 1
