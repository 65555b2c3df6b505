-- uses: payments
SELECT branch, payment_type, date_trunc('hour', paid_at) AS hour_start, count(*) AS payment_count,
    count(*) FILTER (received_at > paid_at + INTERVAL 24 HOUR) AS late_count,
    sum(amount)::DOUBLE AS takings
FROM payments
WHERE pos_name IS NOT NULL AND journal IS NOT NULL AND amount IS NOT NULL AND paid_at IS NOT NULL
GROUP BY ALL
