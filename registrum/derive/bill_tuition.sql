WITH group_teacher AS (
    SELECT group_id, course_id, arg_min(teacher_id, schedule_item_id) AS teacher_id
    FROM study_group JOIN schedule_item USING (group_id, course_id)
    GROUP BY ALL
),
staff AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS place
    FROM user_account WHERE account_role = 'ADMIN'
),
due AS (
    SELECT DISTINCT
        student_id, group_id, teacher_id, course_id, tuition_price,
        (SELECT max(place) + 1 FROM staff) AS n
    FROM enrollment
    JOIN group_teacher USING (group_id)
    JOIN teacher_course USING (teacher_id, course_id)
    WHERE end_at IS NULL AND tuition_price IS NOT NULL
)
SELECT
    (SELECT coalesce(max(payment_id), 0) FROM payment)
        + row_number() OVER (ORDER BY student_id, group_id) AS payment_id,
    student_id, group_id, teacher_id, course_id,
    tuition_price AS price,
    TIMESTAMP '2026-07-01' - to_days((student_id % 30 + 30) % 30) AS paid_at,
    'PAID' AS status,
    user_id AS accepted_by_staff_user_id
FROM due
LEFT JOIN staff ON place = ((student_id::hugeint + group_id) % n + n) % n
