-- uses: export_source, typed_rows
SELECT row_id, total_value::DOUBLE AS order_total,
    if(t.unit_price IS NULL, NULL, price_value)::DOUBLE AS unit_price,
    if(t.quantity IS NULL, NULL, quantity_value)::DOUBLE AS quantity,
    if(t.discount_pct IS NULL, NULL, pct_value)::DOUBLE AS discount_pct,
    if(t.discount_fixed IS NULL, NULL, fixed_value)::DOUBLE AS discount_fixed,
    subtotal_value::DOUBLE AS subtotal
FROM typed_rows AS t
