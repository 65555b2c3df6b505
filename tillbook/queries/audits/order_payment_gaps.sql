-- uses: export_source, shop_orders, payments
SELECT external_id,
    CASE WHEN owed IS NULL THEN 'no_order' WHEN received IS NULL THEN 'unpaid'
        WHEN received < owed THEN 'underpaid' ELSE 'overpaid' END AS finding,
    owed::DOUBLE AS due, coalesce(received, 0)::DOUBLE AS paid, coalesce(n, 0) AS payment_count
FROM (
    SELECT external_id, if(status = 'Cancelled', 0, coalesce(order_total, amount)) AS owed
    FROM shop_orders WHERE is_latest
)
FULL JOIN (
    SELECT external_id, sum(amount) AS received, count(*) AS n
    FROM payments WHERE external_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
) USING (external_id)
WHERE owed IS NULL OR abs(coalesce(received, 0) - owed) > 0.005
