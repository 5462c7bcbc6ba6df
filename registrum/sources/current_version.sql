current_version AS (
    SELECT schedule_version_id, academic_year, semester
    FROM schedule_version
    WHERE is_active
    ORDER BY academic_year DESC, semester DESC, schedule_version_id DESC
    LIMIT 1
),
current_lesson AS (SELECT * FROM schedule_item JOIN current_version USING (schedule_version_id)),
teacher AS (SELECT user_id AS teacher_id, * FROM user_account WHERE account_role = 'TEACHER'),
current_workslot AS (
    SELECT *
    FROM (SELECT teacher_id, unnest(workslots, recursive := true) FROM teacher)
    JOIN current_version USING (academic_year, semester)
)
