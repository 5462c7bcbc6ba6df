-- include catalogue/prerequisite_links
, reach (course_id, prereq_course_id) AS (
    SELECT * FROM link
    UNION
    SELECT r.course_id, l.prereq_course_id
    FROM reach r JOIN link l ON l.course_id = r.prereq_course_id
)
