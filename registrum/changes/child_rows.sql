child_row AS (
    SELECT DISTINCT
        'teacher_workslot' AS table_name, user_id, NULL::bigint AS grade_id,
        concat_ws('/', academic_year, semester, day_of_week, pair_no) AS detail,
        [user_id, academic_year, semester, day_of_week, pair_no] AS place,
        academic_year AS year
    FROM (SELECT user_id, unnest(workslots, recursive := true) FROM user_account)
    WHERE academic_year + semester::bigint + day_of_week + pair_no IS NOT NULL
    UNION
    SELECT
        'retake', student_user_id, grade_id, retake.attempt_no::varchar, [grade_id], year(exam_date)
    FROM exam_grade
    WHERE retake IS NOT NULL
    UNION
    SELECT
        'certificate', student_user_id, grade_id, certificate.certificate_number, [grade_id],
        year(exam_date)
    FROM exam_grade
    WHERE certificate IS NOT NULL
)
