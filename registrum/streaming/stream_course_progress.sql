SELECT
    student_user_id, course_id,
    count(*) AS attempts,
    count(retake) AS retakes,
    max(grade_value) AS best_grade,
    max(exam_date) AS last_exam_date,
    last(grade_value ORDER BY exam_date, grade_id) AS last_grade,
    if(bool_or(passed), 'passed', 'failed') AS standing
FROM (SELECT DISTINCT * FROM exam_grade)
GROUP BY ALL
