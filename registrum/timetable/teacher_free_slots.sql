WITH
-- include sources/current_version
, grid AS (
    SELECT *, unnest(range(1, 7)) AS pair_no
    FROM (SELECT teacher_id, unnest(range(1, 8))::smallint AS day_of_week FROM teacher)
    WHERE EXISTS (FROM current_version)
),
busy AS (SELECT DISTINCT teacher_id, day_of_week, pair_no, 'busy' AS taken FROM current_lesson),
offered AS (
    SELECT DISTINCT teacher_id, day_of_week, pair_no, 'available' AS spare FROM current_workslot
),
week AS (
    SELECT teacher_id, day_of_week, list(coalesce(taken, spare, 'off') ORDER BY pair_no) AS cells
    FROM grid
    LEFT JOIN busy USING (teacher_id, day_of_week, pair_no)
    LEFT JOIN offered USING (teacher_id, day_of_week, pair_no)
    GROUP BY ALL
)
SELECT
    teacher_id, day_of_week,
    cells[1] AS pair_1, cells[2] AS pair_2, cells[3] AS pair_3,
    cells[4] AS pair_4, cells[5] AS pair_5, cells[6] AS pair_6,
    len([c FOR c IN cells IF c = 'available'])::int AS available_count
FROM week
