SELECT
    paid_at::date AS paid_day, status,
    count(*) AS payment_count,
    count(*) - count(accepted_by_staff_user_id) AS online_count,
    coalesce(sum(price), 0)::decimal(20, 2) AS price_total
FROM (SELECT DISTINCT * FROM payment)
GROUP BY ALL
