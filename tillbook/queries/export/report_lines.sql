-- uses: export_source, lines
SELECT row_id, external_id, pos_name, salesperson, journal, product_name, product_category,
    unit_price::DOUBLE AS unit_price, quantity, discount_pct::DOUBLE AS discount_pct,
    discount_fixed::DOUBLE AS discount_fixed, branch, date, payment_type, channel,
    COLUMNS(['total', 'loyalty', 'discount', 'refunds'])::DOUBLE
FROM lines
