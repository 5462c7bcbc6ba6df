WITH
-- include sources/program_members
, fate AS (
    SELECT course_id, prereq_course_ids, CASE
        WHEN course_id IN (SELECT course_id FROM study_group) THEN 'kept'
        WHEN course_id IN (
            SELECT course_id FROM program_member UNION SELECT course_id FROM teacher_course
            UNION SELECT course_id FROM schedule_item UNION SELECT course_id FROM payment
            UNION SELECT course_id FROM entrance_exam UNION SELECT course_id FROM exam_grade
        ) THEN 'blocked'
        ELSE 'deleted'
    END AS outcome
    FROM course
),
link AS (
    SELECT
        course_id, required_id,
        outcome = 'deleted' OR required_id IN (SELECT course_id FROM fate WHERE outcome = 'deleted')
            AS lost
    FROM (SELECT *, unnest(list_distinct(prereq_course_ids)) AS required_id FROM fate)
)
SELECT
    course_id, outcome,
    count(*) FILTER (lost) AS links_removed,
    coalesce(string_agg(required_id, ',' ORDER BY required_id) FILTER (NOT lost), '')
        AS prerequisites
FROM fate
LEFT JOIN link USING (course_id)
GROUP BY ALL
