WITH member AS (
    SELECT program_id, course_id, course_hours, min(seq_no) AS seq_no
    FROM (SELECT course_id, course_hours, unnest(programs, recursive := true) FROM course)
    GROUP BY ALL
), offered AS (
    SELECT
        *,
        (
            SELECT min(tuition_price) FROM teacher_course t
            WHERE t.course_id = m.course_id AND tuition_price > 0
        ) AS cheapest,
        EXISTS (
            FROM program_teacher s JOIN teacher_course t USING (teacher_id)
            WHERE s.program_id = m.program_id AND t.course_id = m.course_id
        ) AS covered
    FROM member m
), staff AS (SELECT DISTINCT * FROM program_teacher)
SELECT
    p.program_id, program_name, p.price,
    count(course_id) AS course_count,
    coalesce(string_agg(course_id, ',' ORDER BY seq_no NULLS LAST, course_id), '') AS curriculum,
    coalesce(sum(course_hours), 0)::bigint AS total_hours,
    if(bool_and(cheapest IS NOT NULL), sum(cheapest), NULL)::decimal(20, 2) AS separate_price,
    (separate_price - p.price)::decimal(20, 2) AS saving,
    (SELECT count(*) FROM staff s WHERE s.program_id = p.program_id) AS teacher_count,
    (
        SELECT coalesce(sum(s.price), 0) FROM staff s WHERE s.program_id = p.program_id
    )::decimal(20, 2) AS teacher_fees,
    count(*) FILTER (NOT covered) AS uncovered_courses,
    (
        SELECT count(DISTINCT student_id) FROM enrollment JOIN study_group g USING (group_id)
        WHERE end_at IS NULL AND g.program_id = p.program_id
    ) AS student_count
FROM program p
LEFT JOIN offered o ON o.program_id = p.program_id
GROUP BY p.program_id, program_name, p.price
