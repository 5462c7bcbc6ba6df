WITH step AS (
    SELECT schedule_version_id, lag(schedule_version_id) OVER (
        PARTITION BY academic_year, semester ORDER BY version_no, schedule_version_id
    ) AS previous_version_id
    FROM schedule_version
    QUALIFY previous_version_id IS NOT NULL
),
later AS (
    SELECT s.*, group_id, teacher_id, course_id, classroom_id, day_of_week, pair_no
    FROM step s JOIN schedule_item i ON i.schedule_version_id = s.schedule_version_id
),
earlier AS (
    SELECT s.*, group_id, teacher_id, course_id, classroom_id, day_of_week, pair_no
    FROM step s JOIN schedule_item i ON i.schedule_version_id = s.previous_version_id
)
SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
