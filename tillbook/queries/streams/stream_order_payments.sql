-- uses: export_source, shop_orders, payments
SELECT order_row AS row_id, o.external_id, ordered_at, count(payment_id) AS payment_count,
    coalesce(sum(p.amount), 0)::DOUBLE AS paid, min(paid_at) AS first_paid_at
FROM shop_orders AS o
LEFT JOIN payments AS p ON p.external_id = o.external_id
    AND paid_at BETWEEN ordered_at AND ordered_at + INTERVAL 24 HOUR
WHERE ordered_at IS NOT NULL
GROUP BY ALL
