WITH term AS (
    SELECT academic_year, semester
    FROM schedule_version WHERE is_active ORDER BY ALL LIMIT 1 OFFSET 3
),
term_group AS (SELECT * FROM study_group JOIN term USING (academic_year, semester)),
standing AS (
    SELECT
        g.course_id, e.student_id,
        bool_or(x.passed) AS passed, bool_or(x.retake IS NOT NULL) AS retaken
    FROM enrollment e
    JOIN term_group g USING (group_id)
    LEFT JOIN exam_grade x ON x.student_user_id = e.student_id AND x.course_id = g.course_id
    WHERE e.end_at IS NULL
    GROUP BY ALL
),
caption AS (
    SELECT DISTINCT course_id, fio || ' (' || qualification || ')' AS caption
    FROM teacher_course
    JOIN user_account ON user_id = teacher_id AND account_role = 'TEACHER'
)
SELECT
    s.course_id,
    (SELECT course_name FROM course c WHERE c.course_id = s.course_id) AS course_name,
    coalesce((
        SELECT string_agg(caption, ', ' ORDER BY caption) FROM caption c
        WHERE c.course_id = s.course_id
    ), '—') AS teachers,
    count(*) AS enrolled_students,
    (SELECT count(*) FROM term_group g WHERE g.course_id = s.course_id) AS group_count,
    (round(10000 * count(*) FILTER (passed) / count(*)) / 100)::decimal(5, 2) AS passed_pct,
    (round(10000 * count(*) FILTER (NOT passed) / count(*)) / 100)::decimal(5, 2) AS failed_pct,
    (round(10000 * count(*) FILTER (retaken) / count(*)) / 100)::decimal(5, 2) AS retake_pct
FROM standing s
GROUP BY s.course_id
ORDER BY s.course_id
