SELECT enrollment_id, e.student_id, g.course_id, payment_id, paid_at, payment_id IS NULL AS unpaid
FROM enrollment e
JOIN study_group g USING (group_id)
LEFT JOIN payment p ON status = 'PAID' AND p.student_id = e.student_id AND p.course_id = g.course_id
    AND paid_at BETWEEN start_at - INTERVAL 30 DAY AND start_at + INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY paid_at, payment_id) = 1
