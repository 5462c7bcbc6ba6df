WITH
-- include sources/current_version
, accepted AS (
    SELECT teacher_id
    FROM (SELECT teacher_id, unnest(acks, recursive := true) FROM teacher)
    JOIN current_version USING (schedule_version_id)
    WHERE status IN ('SEEN', 'APPROVED')
)
SELECT
    teacher_id, fio, qualification,
    count(DISTINCT c.course_id) AS unacknowledged_count,
    array_to_string(list_sort(list_distinct(list(course_name))), ', ') AS courses,
    (round(10000 * count(DISTINCT c.course_id) / count(DISTINCT l.course_id)) / 100)::decimal(5, 2)
        AS unacknowledged_pct
FROM teacher
ANTI JOIN accepted USING (teacher_id)
JOIN current_lesson l USING (teacher_id)
LEFT JOIN course c ON c.course_id = l.course_id
GROUP BY teacher_id, fio, qualification
HAVING unacknowledged_count > 0
ORDER BY unacknowledged_count DESC, teacher_id
