SELECT
    coalesce(c.direction, '—') AS direction,
    midnight::date AS calendar_day,
    count(*) AS enrollments,
    count(DISTINCT student_id) AS students
FROM enrollment
LEFT JOIN study_group USING (group_id)
LEFT JOIN course c USING (course_id)
JOIN generate_series(TIMESTAMP '2023-09-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) d (midnight)
    ON start_at <= midnight AND coalesce(end_at, 'infinity') > midnight
GROUP BY ALL
