WITH
-- include sources/current_version
SELECT
    teacher_id, academic_year, semester, day_of_week, pair_no,
    bool_or(schedule_item_id IS NOT NULL) AS taught,
    bool_or(schedule_item_id IS NULL) AS declared
FROM (FROM current_lesson UNION ALL BY NAME FROM current_workslot)
WHERE day_of_week IS NOT NULL AND pair_no IS NOT NULL
GROUP BY ALL
