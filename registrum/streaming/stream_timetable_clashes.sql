SELECT schedule_item_id, resource_kind, resource_id, ids[1] AS holder_item_id
FROM (
    SELECT *, string_split(lesson_ids, ',')::bigint[] AS ids, unnest(ids) AS schedule_item_id
    FROM (
-- include timetable/timetable_clashes
    )
)
WHERE schedule_item_id <> ids[1]
