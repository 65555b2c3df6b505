-- uses: lines
paid AS (
    SELECT channel, branch, date, salesperson,
        coalesce(nullif(replace(lower(payment_type), '|', '_'), ''), 'unmatched') AS name,
        sum(total)::DOUBLE AS sales
    FROM lines GROUP BY ALL
),
channel_days AS (
    SELECT channel, branch, date, salesperson,
        sum(total)::DOUBLE AS total, sum(loyalty)::DOUBLE AS loyalty,
        sum(discount)::DOUBLE AS discount, sum(refunds)::DOUBLE AS refunds
    FROM lines GROUP BY ALL
)
