SELECT
    enrollment_id, student_id, group_id, start_at,
    if(closed_now, greatest(start_at, TIMESTAMP '2026-07-01'), end_at) AS end_at,
    closed_now
FROM (
    SELECT *, end_at IS NULL AND group_id IN (
        SELECT group_id FROM study_group WHERE (academic_year, semester) < (2026, 1)
    ) AS closed_now
    FROM enrollment
)
