-- uses: export_source, lines
SELECT * EXCLUDE (whole), CASE WHEN whole > 0 THEN sales / whole::DOUBLE END AS share
FROM (
    SELECT branch, year_month, payment_type, count(*) AS line_count, sum(total)::DOUBLE AS sales,
        sum(discount)::DOUBLE AS discount, sum(refunds)::DOUBLE AS refunds,
        sum(sum(total)) OVER (PARTITION BY branch, year_month) AS whole
    FROM lines GROUP BY branch, year_month, payment_type
)
