WITH
-- include sources/program_members
, purchase AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS buyers
    FROM (
        SELECT DISTINCT student_id, course_id
        FROM payment JOIN course USING (course_id)
        WHERE status = 'PAID'
    )
),
pair AS (
    SELECT
        a.course_id AS course_a, b.course_id AS course_b, count(*) AS both_buyers,
        a.buyers AS buyers_a, b.buyers AS buyers_b
    FROM purchase a
    JOIN purchase b ON a.student_id = b.student_id AND a.course_id < b.course_id
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM program_member a JOIN program_member b USING (program_id)
    WHERE a.course_id = course_a AND b.course_id = course_b
) AS share_program
FROM pair
WHERE both_buyers >= 2
