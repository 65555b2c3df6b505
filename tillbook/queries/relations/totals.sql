-- uses: lines
totals AS (
    SELECT date, branch, salesperson, payment_type, sale_type, channel, count(*) AS line_count,
        sum(total) AS total, sum(loyalty) AS loyalty,
        sum(discount) AS discount, sum(refunds) AS refunds
    FROM lines GROUP BY ALL
)
