program_member AS (
    SELECT DISTINCT entry.program_id, course_id
    FROM (SELECT course_id, unnest(programs) AS entry FROM course)
    WHERE entry.program_id IS NOT NULL
)
