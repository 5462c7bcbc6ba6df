WITH dependent (table_name, row_id, schedule_version_id, effect) AS (
    SELECT 'schedule_version', schedule_version_id, schedule_version_id, 'deleted'
    FROM schedule_version
    UNION SELECT 'schedule_item', schedule_item_id, schedule_version_id, 'deleted'
    FROM schedule_item
    UNION SELECT 'schedule_ack', user_id, unnest([a.schedule_version_id FOR a IN acks]), 'deleted'
    FROM user_account
    UNION SELECT 'entrance_exam', entrance_exam_id, schedule_version_id, 'set_null'
    FROM entrance_exam JOIN schedule_item USING (schedule_item_id)
)
SELECT *
FROM dependent
WHERE schedule_version_id IN (SELECT schedule_version_id FROM schedule_version WHERE NOT is_active)
