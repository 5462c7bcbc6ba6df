WITH studied AS (
    SELECT student_id, course_id, count(DISTINCT group_id) AS attended
    FROM enrollment JOIN study_group USING (group_id)
    GROUP BY ALL
),
paid AS (
    SELECT student_id, course_id, count(*) AS payments, sum(price) AS total
    FROM (SELECT DISTINCT * FROM payment WHERE status = 'PAID')
    GROUP BY ALL
)
SELECT
    student_id, course_id,
    coalesce(attended, 0) AS group_count,
    coalesce(payments, 0) AS payment_count,
    coalesce(total, 0)::decimal(20, 2) AS paid_total,
    if(payments IS NULL, 'unpaid', if(attended IS NULL, 'not_enrolled', 'matched')) AS finding
FROM studied
FULL JOIN paid USING (student_id, course_id)
