WITH
-- include sources/current_version
, term_group AS (
    SELECT * FROM study_group SEMI JOIN current_version USING (academic_year, semester)
),
day_load AS (SELECT teacher_id, day_of_week, count(*) AS lessons FROM current_lesson GROUP BY ALL),
extremes AS (
    SELECT
        teacher_id,
        first(day_of_week ORDER BY lessons DESC, day_of_week) AS busiest, max(lessons) AS most,
        first(day_of_week ORDER BY lessons, day_of_week) AS lightest, min(lessons) AS fewest
    FROM day_load
    GROUP BY ALL
)
SELECT
    t.teacher_id, fio, qualification,
    (SELECT count(DISTINCT course_id) FROM current_lesson l WHERE l.teacher_id = t.teacher_id)
        AS course_count,
    (
        SELECT count(DISTINCT student_id)
        FROM current_lesson l JOIN term_group USING (group_id) JOIN enrollment USING (group_id)
        WHERE l.teacher_id = t.teacher_id AND end_at IS NULL
    ) AS student_count,
    (SELECT count(DISTINCT day_of_week) FROM current_workslot w WHERE w.teacher_id = t.teacher_id)
        AS working_days,
    coalesce(busiest, -1)::int AS busiest_day,
    coalesce(most, 0) AS busiest_day_lessons,
    coalesce(lightest, -1)::int AS lightest_day,
    coalesce(fewest, 0) AS lightest_day_lessons,
    if(EXISTS (FROM term_group WHERE curator_teacher_id = t.teacher_id), 'Да', 'Нет') AS is_curator
FROM teacher t
LEFT JOIN extremes USING (teacher_id)
ORDER BY t.teacher_id
