-- uses: export_source, lines
SELECT row_id, COLUMNS(['price_discount', 'percent_discount'])::DOUBLE,
    discount_fixed::DOUBLE AS discount_fixed, discount::DOUBLE AS discount
FROM lines
