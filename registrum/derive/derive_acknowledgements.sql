WITH
-- include sources/current_version
, answer AS (
    SELECT teacher_id, unnest(acks, recursive := true), generate_subscripts(acks, 1) AS place
    FROM teacher
),
given AS (
    SELECT schedule_version_id, teacher_id, status, false AS inserted
    FROM answer
    JOIN current_version USING (schedule_version_id)
    QUALIFY place = min(place) OVER (PARTITION BY teacher_id)
)
SELECT * FROM given
UNION
SELECT schedule_version_id, teacher_id, 'APPROVED', true
FROM current_lesson
ANTI JOIN given USING (teacher_id)
