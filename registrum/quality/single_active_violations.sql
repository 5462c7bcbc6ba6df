WITH active (table_name, key_value, id) AS (
    SELECT 'enrollment', student_id::varchar, enrollment_id FROM enrollment WHERE end_at IS NULL
    UNION ALL
    SELECT 'schedule_version', academic_year || '/' || semester, schedule_version_id
    FROM schedule_version WHERE is_active
)
SELECT table_name, key_value, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM active
GROUP BY ALL
HAVING count(*) > 1
