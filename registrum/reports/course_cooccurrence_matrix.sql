WITH
-- include sources/program_members
, partner AS (
    SELECT a.course_id AS row_course, list(b.course_id) AS ids
    FROM program_member a
    JOIN program_member b ON a.program_id = b.program_id AND a.course_id <> b.course_id
    GROUP BY ALL
)
SELECT
    row_course,
    (1 IN ids)::int AS c_1, (2 IN ids)::int AS c_2, (3 IN ids)::int AS c_3,
    (4 IN ids)::int AS c_4, (10 IN ids)::int AS c_10, (11 IN ids)::int AS c_11,
    (13 IN ids)::int AS c_13, (14 IN ids)::int AS c_14, (15 IN ids)::int AS c_15,
    (16 IN ids)::int AS c_16, (17 IN ids)::int AS c_17, (18 IN ids)::int AS c_18,
    (19 IN ids)::int AS c_19, (20 IN ids)::int AS c_20, (21 IN ids)::int AS c_21,
    (22 IN ids)::int AS c_22, (24 IN ids)::int AS c_24
FROM partner
ORDER BY row_course
