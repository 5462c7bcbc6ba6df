WITH item (fee_kind, source_id, student_id, paid_at, amount) AS (
    SELECT 'tuition', payment_id, student_id, paid_at, price FROM payment WHERE status = 'PAID'
    UNION
    SELECT 'entrance', entrance_exam_id, student_user_id, paid_at, fee
    FROM entrance_exam WHERE pay_status = 'PAID'
    UNION
    SELECT 'retake', grade_id, student_user_id, retake.paid_at, retake.fee
    FROM exam_grade WHERE retake.pay_status = 'PAID'
)
SELECT *, (sum(amount) OVER (
    PARTITION BY student_id ORDER BY paid_at NULLS LAST, fee_kind, source_id
))::decimal(20, 2) AS running_total
FROM item
WHERE amount IS NOT NULL
