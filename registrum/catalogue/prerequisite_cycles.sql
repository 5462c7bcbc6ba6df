WITH RECURSIVE
-- include catalogue/reachable_courses
SELECT a.course_id, min(a.prereq_course_id) AS cycle_id, count(*) AS cycle_size
FROM reach a
JOIN reach b ON b.course_id = a.prereq_course_id AND b.prereq_course_id = a.course_id
GROUP BY a.course_id
