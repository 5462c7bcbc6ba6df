WITH RECURSIVE
-- include catalogue/reachable_courses
, judged AS (
    SELECT course_id, greatest(coalesce(course_hours, 0), 0)::bigint AS own_hours, course_id IN (
        SELECT course_id FROM reach
        WHERE prereq_course_id IN (SELECT course_id FROM reach WHERE course_id = prereq_course_id)
    ) AS blocked
    FROM course
),
route (course_id, courses, total_hours) AS (
    SELECT course_id, 1, own_hours FROM judged WHERE NOT blocked
    UNION
    SELECT j.course_id, courses + 1, total_hours + own_hours
    FROM route r
    JOIN link l ON l.prereq_course_id = r.course_id
    JOIN judged j ON j.course_id = l.course_id AND NOT blocked
)
SELECT course_id, blocked, max(courses) AS study_level, max(total_hours) AS chain_hours
FROM judged
LEFT JOIN route USING (course_id)
GROUP BY ALL
