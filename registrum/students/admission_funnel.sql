WITH sitting AS (
    SELECT *
    FROM entrance_exam
    QUALIFY row_number() OVER (
        PARTITION BY student_user_id, course_id ORDER BY taken_at, entrance_exam_id
    ) = 1
),
started AS (
    SELECT *, (
        SELECT min(start_at) FROM enrollment JOIN study_group g USING (group_id)
        WHERE student_id = s.student_user_id AND g.course_id = s.course_id
            AND start_at >= s.taken_at AND s.passed AND s.admitted
    ) AS started_at
    FROM sitting s
),
finished AS (
    SELECT *, EXISTS (
        FROM exam_grade x
        WHERE x.student_user_id = s.student_user_id AND x.course_id = s.course_id
            AND x.passed AND exam_date >= started_at
    ) AS graduated
    FROM started s
)
SELECT
    course_id,
    count(*) AS applicants,
    count(*) FILTER (passed) AS passed_entrance,
    count(*) FILTER (passed AND f.admitted) AS admitted,
    count(started_at) AS enrolled,
    count(*) FILTER (graduated) AS completed
FROM finished f
GROUP BY course_id
