-- uses: export_source, lines
SELECT row_id, date, branch, salesperson, payment_type, sale_type,
    COLUMNS(['total', 'loyalty', 'discount', 'refunds'])::DOUBLE
FROM lines
