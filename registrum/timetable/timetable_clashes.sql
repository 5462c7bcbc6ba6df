WITH booking AS (
    SELECT
        *,
        unnest(['group', 'teacher', 'room']) AS resource_kind,
        unnest([group_id, teacher_id, classroom_id]) AS resource_id
    FROM schedule_item
)
SELECT
    schedule_version_id, day_of_week, pair_no, resource_kind, resource_id,
    count(*) AS lesson_count,
    string_agg(schedule_item_id, ',' ORDER BY schedule_item_id) AS lesson_ids
FROM booking
GROUP BY ALL
HAVING count(*) > 1
