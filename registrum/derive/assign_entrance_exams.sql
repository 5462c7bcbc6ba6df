WITH alternative AS (
    SELECT g.course_id, list(c.course_id ORDER BY c.course_id) AS ids, count(*) AS n
    FROM (SELECT DISTINCT course_id FROM study_group) g
    JOIN course c ON c.course_id <> g.course_id
    GROUP BY g.course_id
),
sitting AS (
    SELECT
        student_id AS student_user_id,
        coalesce(ids[(((student_id::hugeint + group_id) % n + n) % n)::bigint + 1], course_id)
            AS course_id
    FROM enrollment
    JOIN study_group USING (group_id)
    LEFT JOIN alternative USING (course_id)
    WHERE end_at IS NULL
    EXCEPT
    SELECT student_user_id, course_id FROM entrance_exam
)
SELECT
    student_user_id, course_id,
    (SELECT min(schedule_item_id) FROM schedule_item) AS schedule_item_id,
    TIMESTAMP '2026-07-01' - to_days((student_user_id % 60 + 60) % 60) AS taken_at,
    (40 + (student_user_id % 61 + 61) % 61)::smallint AS grade_value,
    grade_value >= 60 AS passed,
    grade_value >= 60 AS admitted,
    700::decimal(10, 2) AS fee,
    'PAID' AS pay_status,
    taken_at AS paid_at
FROM sitting
