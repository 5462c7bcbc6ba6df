WITH
-- include sources/csv_records
, wanted AS (
    SELECT user_id AS student_id, arg_max(group_id, line_id) AS group_id
    FROM csv_record r
    WHERE file_kind = 'student' AND sound AND r.group_id IN (
        SELECT group_id FROM study_group
        UNION SELECT group_id FROM csv_record WHERE file_kind = 'study_group' AND sound
    )
    GROUP BY user_id
),
staying AS (
    SELECT student_id, min(enrollment_id) AS enrollment_id
    FROM enrollment JOIN wanted USING (student_id, group_id)
    WHERE end_at IS NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, end_at IS NULL
        AND student_id IN (SELECT student_id FROM wanted)
        AND enrollment_id NOT IN (SELECT enrollment_id FROM staying) AS closing
    FROM enrollment
)
SELECT
    enrollment_id, student_id, group_id, start_at,
    if(closing, greatest(start_at, TIMESTAMP '2026-07-01'), end_at) AS end_at,
    if(closing, 'closed', 'kept') AS outcome
FROM marked
UNION ALL
SELECT
    (SELECT coalesce(max(enrollment_id), 0) FROM enrollment)
        + row_number() OVER (ORDER BY student_id),
    student_id, group_id, TIMESTAMP '2026-07-01', NULL, 'opened'
FROM wanted
ANTI JOIN staying USING (student_id)
