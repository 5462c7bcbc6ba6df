WITH spending AS (
    SELECT user_id, fio, coalesce(sum(price), 0)::decimal(20, 2) AS total_paid
    FROM user_account
    LEFT JOIN (SELECT DISTINCT * FROM payment WHERE status = 'PAID') ON student_id = user_id
    WHERE account_role = 'STUDENT'
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY total_paid DESC, fio NULLS LAST, user_id) AS place,
    user_id AS student_id, fio, total_paid
FROM spending
ORDER BY place
LIMIT 100 OFFSET 100
