WITH RECURSIVE
-- include catalogue/reachable_courses
-- No shortest path has more links than there are courses to reach, which ends walks on cycles.
, walk (course_id, prereq_course_id, links, most) AS (
    SELECT course_id, course_id, 0, count(*) FROM reach GROUP BY course_id
    UNION
    SELECT w.course_id, l.prereq_course_id, links + 1, most
    FROM walk w JOIN link l ON l.course_id = w.prereq_course_id
    WHERE links < most
)
SELECT course_id, prereq_course_id, min(links) AS distance
FROM walk
WHERE course_id <> prereq_course_id
GROUP BY ALL
