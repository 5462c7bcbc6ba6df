SELECT
    grade_id, student_user_id, course_id, exam_date, grade_value,
    (row_number() OVER history)::int AS attempt_no,
    lag(grade_value) OVER history AS previous_grade,
    first_value(grade_value) OVER backwards AS final_grade,
    bool_or(passed) OVER (PARTITION BY student_user_id, course_id) AS ever_passed
FROM (SELECT DISTINCT * FROM exam_grade)
WINDOW
    history AS (PARTITION BY student_user_id, course_id ORDER BY exam_date, grade_id),
    backwards AS (PARTITION BY student_user_id, course_id ORDER BY exam_date DESC, grade_id DESC)
