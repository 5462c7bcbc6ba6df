SELECT
    date_trunc('month', paid_at)::date AS paid_month, teacher_id, course_id,
    count(*) AS payment_count,
    coalesce(sum(price) FILTER (status = 'PAID'), 0)::decimal(20, 2) AS paid_total,
    coalesce(sum(price) FILTER (status = 'REFUND'), 0)::decimal(20, 2) AS refund_total,
    coalesce(sum(price) FILTER (status = 'CANCELED'), 0)::decimal(20, 2) AS canceled_total,
    count(DISTINCT student_id) FILTER (status = 'PAID') AS paying_students,
    count(*) FILTER (status = 'PAID' AND price < tuition_price) AS below_list_count
FROM (SELECT DISTINCT * FROM payment)
LEFT JOIN (SELECT DISTINCT * FROM teacher_course) USING (teacher_id, course_id)
GROUP BY ALL
