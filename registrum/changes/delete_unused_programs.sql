WITH
-- include sources/program_members
, fate AS (
    SELECT *, EXISTS (FROM study_group g WHERE g.program_id = p.program_id) AS followed
    FROM program p
    LEFT JOIN program_member USING (program_id)
)
SELECT
    program_id,
    if(followed, 'kept', 'deleted') AS outcome,
    count(course_id) FILTER (NOT followed) AS courses_released
FROM fate
GROUP BY ALL
