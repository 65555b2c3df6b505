-- uses: export_source, totals
SELECT date, branch, salesperson, payment_type, sale_type, line_count,
    COLUMNS(['total', 'loyalty', 'discount', 'refunds'])::DOUBLE
FROM totals
