WITH stay AS (SELECT * FROM enrollment WHERE end_at IS NULL OR end_at > start_at),
headcount AS (
    SELECT a.group_id, a.start_at AS instant, count(DISTINCT b.student_id) AS present
    FROM stay a
    JOIN stay b ON b.group_id = a.group_id
        AND b.start_at <= a.start_at AND coalesce(b.end_at, 'infinity') > a.start_at
    GROUP BY ALL
),
peak AS (
    SELECT * FROM headcount
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY present DESC, instant) = 1
)
SELECT
    g.group_id, capacity,
    (SELECT count(DISTINCT student_id) FROM stay s WHERE s.group_id = g.group_id AND end_at IS NULL)
        AS open_students,
    coalesce(present, 0) AS peak_students,
    instant AS peak_at,
    coalesce(present, 0) > capacity AS overbooked
FROM study_group g
LEFT JOIN peak USING (group_id)
