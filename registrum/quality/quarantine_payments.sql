WITH judged AS (
    SELECT payment_id, copies, concat_ws(
        ',',
        if(price IS NULL, 'missing_price', NULL),
        if(price <= 0, 'bad_price', NULL),
        if(status IN ('PAID', 'CANCELED', 'REFUND'), NULL, 'bad_status'),
        if(student_id IN (SELECT user_id FROM user_account WHERE account_role = 'STUDENT'),
            NULL, 'unknown_student'),
        if(EXISTS (
            FROM teacher_course o WHERE o.teacher_id = p.teacher_id AND o.course_id = p.course_id
        ), NULL, 'unknown_offer'),
        if(accepted_by_staff_user_id IS NULL OR accepted_by_staff_user_id IN (
            SELECT user_id FROM user_account WHERE account_role = 'ADMIN'
        ), NULL, 'unknown_cashier')
    ) AS reasons
    FROM (SELECT *, count(*) AS copies FROM payment GROUP BY ALL) p
)
SELECT payment_id, copies, reasons = '' AS accepted, reasons FROM judged
