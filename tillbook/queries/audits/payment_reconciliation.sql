-- uses: export_source, lines, payments
SELECT branch, date, payment_type, coalesce(sold, 0)::DOUBLE AS reported,
    coalesce(paid, 0)::DOUBLE AS taken,
    (coalesce(paid, 0) - coalesce(sold, 0))::DOUBLE AS difference
FROM (SELECT branch, date, payment_type, sum(total) AS sold FROM lines GROUP BY ALL)
FULL JOIN (
    SELECT branch, paid_at::DATE AS date, payment_type, sum(amount) AS paid
    FROM payments
    WHERE pos_name IS NOT NULL AND journal IS NOT NULL
        AND amount IS NOT NULL AND paid_at IS NOT NULL
    GROUP BY ALL
) USING (branch, date, payment_type)
