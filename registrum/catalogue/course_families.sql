WITH RECURSIVE
-- include sources/program_members
, kin (course_id, relative_id) AS (
    SELECT course_id, course_id FROM course
    UNION
    SELECT k.course_id, b.course_id
    FROM kin k
    JOIN program_member a ON a.course_id = k.relative_id
    JOIN program_member b USING (program_id)
)
SELECT
    k.course_id,
    min(relative_id) AS family_id,
    count(DISTINCT relative_id) AS family_size,
    count(DISTINCT program_id) AS program_count
FROM kin k
LEFT JOIN program_member m ON m.course_id = relative_id
GROUP BY k.course_id
