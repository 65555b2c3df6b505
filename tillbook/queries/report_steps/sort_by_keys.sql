-- uses: export_source, totals
SELECT date, branch, salesperson, payment_type, sale_type,
    COLUMNS(['total', 'loyalty', 'discount', 'refunds'])::DOUBLE,
    row_number() OVER (ORDER BY date, branch, salesperson, payment_type, sale_type) AS position
FROM totals
