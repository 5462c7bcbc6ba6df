WITH
-- include sources/program_members
SELECT a.course_id AS row_course, b.course_id AS col_course, count(*) AS shared_programs
FROM program_member a
JOIN program_member b USING (program_id)
WHERE a.course_id <> b.course_id
GROUP BY ALL
