bad_labels (table_name, column_name, bad_label, id) AS (
    SELECT 'user_account', 'account_role', account_role, user_id
    FROM user_account WHERE account_role NOT IN ('STUDENT', 'TEACHER', 'ADMIN')
    UNION SELECT 'user_account', 'acks.status', ack.status, user_id
    FROM (SELECT user_id, unnest(acks) AS ack FROM user_account)
    WHERE ack.status NOT IN ('SEEN', 'APPROVED', 'REJECTED')
    UNION SELECT 'payment', 'status', status, payment_id
    FROM payment WHERE status NOT IN ('PAID', 'CANCELED', 'REFUND')
    UNION SELECT 'entrance_exam', 'pay_status', pay_status, entrance_exam_id
    FROM entrance_exam WHERE pay_status NOT IN ('NOT_REQUIRED', 'UNPAID', 'PAID')
    UNION SELECT 'exam_grade', 'retake.pay_status', retake.pay_status, grade_id
    FROM exam_grade WHERE retake.pay_status NOT IN ('NOT_REQUIRED', 'UNPAID', 'PAID')
)
