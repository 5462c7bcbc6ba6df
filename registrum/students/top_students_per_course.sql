WITH best AS (
    SELECT *
    FROM exam_grade
    WHERE passed AND grade_value BETWEEN 0 AND 100
    QUALIFY row_number() OVER (
        PARTITION BY course_id, student_user_id ORDER BY grade_value DESC, exam_date, grade_id
    ) = 1
)
SELECT
    course_id,
    (row_number() OVER (PARTITION BY course_id ORDER BY grade_value DESC, exam_date, grade_id))::int
        AS place,
    student_user_id, grade_id, grade_value, exam_date
FROM best
QUALIFY place <= 3
