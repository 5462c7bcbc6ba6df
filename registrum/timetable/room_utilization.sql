WITH
-- include sources/current_version
, lesson AS (
    SELECT classroom_id, day_of_week * 10 + pair_no AS slot, capacity AS needed
    FROM current_lesson
    LEFT JOIN study_group USING (group_id)
    WHERE day_of_week BETWEEN 1 AND 7 AND pair_no BETWEEN 1 AND 6
)
SELECT
    classroom_id, room_number, capacity,
    count(slot) AS lesson_count,
    count(DISTINCT slot) AS booked_slots,
    (round(10000 * count(DISTINCT slot) / 42) / 100)::decimal(5, 2) AS utilization_pct,
    count(*) FILTER (needed > capacity) AS too_small_lessons
FROM classroom
LEFT JOIN lesson USING (classroom_id)
GROUP BY ALL
