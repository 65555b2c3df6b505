-- uses: payments
WITH marked AS (
    SELECT *, paid_at > lag(paid_at) OVER (PARTITION BY pos_name ORDER BY paid_at)
        + INTERVAL 30 MINUTE AS starts_anew
    FROM payments WHERE pos_name IS NOT NULL AND paid_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY pos_name ORDER BY paid_at) AS spell
    FROM marked
)
SELECT pos_name, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at,
    count(*) AS payment_count, coalesce(sum(amount), 0)::DOUBLE AS takings
FROM numbered GROUP BY pos_name, spell
