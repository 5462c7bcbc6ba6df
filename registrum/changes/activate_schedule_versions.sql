WITH request AS (
    SELECT
        academic_year, semester,
        min(schedule_version_id) FILTER (version_no = 1) AS first_id,
        arg_min(created_at, schedule_version_id) FILTER (version_no = 1) AS first_created,
        CASE
            WHEN semester NOT IN (1, 2) OR bool_or(is_active AND version_no <> 1) THEN 'refused'
            WHEN bool_or(version_no = 1) THEN 'updated'
            ELSE 'inserted'
        END AS outcome
    FROM (SELECT DISTINCT academic_year, semester FROM study_group)
    LEFT JOIN schedule_version USING (academic_year, semester)
    GROUP BY academic_year, semester
)
SELECT
    academic_year, semester, outcome,
    CASE outcome
        WHEN 'updated' THEN first_id
        WHEN 'inserted' THEN (SELECT coalesce(max(schedule_version_id), 0) FROM schedule_version)
            + row_number() OVER (PARTITION BY outcome ORDER BY academic_year, semester)
    END AS schedule_version_id,
    CASE outcome
        WHEN 'updated' THEN first_created
        WHEN 'inserted' THEN TIMESTAMP '2026-07-01'
    END AS created_at
FROM request
