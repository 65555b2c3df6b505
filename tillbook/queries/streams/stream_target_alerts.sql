-- uses: payments, targets
WITH running AS (
    SELECT *, strftime(paid_at, '%Y-%m') AS year_month,
        sum(amount) OVER (PARTITION BY branch, year_month ORDER BY received_at, payment_id)
            AS so_far
    FROM payments WHERE pos_name IS NOT NULL AND amount IS NOT NULL AND paid_at IS NOT NULL
)
SELECT branch, year_month, t.target::DOUBLE AS target, payment_id, received_at,
    so_far::DOUBLE AS takings
FROM running JOIN branch_targets AS t USING (branch, year_month)
WHERE t.target > 0 AND so_far >= t.target
QUALIFY row_number() OVER (PARTITION BY branch, year_month ORDER BY received_at, payment_id) = 1
