-- uses: export_source, lines
WITH headings AS (
    SELECT DISTINCT channel, 'sales' AS measure, payment_type FROM lines
    UNION ALL
    SELECT channel, measure, NULL
    FROM unnest(['product', 'grooming', 'app']) AS c(channel),
        unnest(['total', 'loyalty', 'discount', 'refunds']) AS m(measure)
), amounts AS (
    SELECT branch, date, salesperson, channel,
        unnest(['sales', 'total', 'loyalty', 'discount', 'refunds']) AS measure,
        unnest([payment_type]) AS paid_by,
        unnest([total, total, loyalty, discount, refunds]) AS amount
    FROM lines
)
SELECT branch, date, salesperson, channel, measure, payment_type,
    coalesce(sum(amount) FILTER (paid_by IS NOT DISTINCT FROM payment_type), 0)::DOUBLE AS amount
FROM (FROM (SELECT DISTINCT branch, date, salesperson FROM lines), headings)
LEFT JOIN amounts USING (branch, date, salesperson, channel, measure)
GROUP BY ALL
