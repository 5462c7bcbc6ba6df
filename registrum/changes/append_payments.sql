SELECT
    date_trunc('month', paid_at)::date AS paid_month,
    count(*) AS row_count,
    count(DISTINCT payment_id) AS payment_count,
    min(payment_id) AS min_payment_id,
    max(payment_id) AS max_payment_id,
    coalesce(sum(price), 0)::decimal(20, 2) AS price_total
FROM payment
GROUP BY ALL
