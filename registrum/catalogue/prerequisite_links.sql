link AS (
    SELECT DISTINCT *
    FROM (SELECT course_id, unnest(prereq_course_ids) AS prereq_course_id FROM course)
    WHERE prereq_course_id <> course_id AND prereq_course_id IN (SELECT course_id FROM course)
)
