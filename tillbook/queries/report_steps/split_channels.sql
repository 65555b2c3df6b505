-- uses: export_source, totals
SELECT channel, date, branch, salesperson, payment_type,
    COLUMNS(['total', 'loyalty', 'discount', 'refunds'])::DOUBLE
FROM totals
