SELECT row_id,
    last_value(
        COLUMNS(* EXCLUDE (row_id, unit_price, quantity, discount_pct, discount_fixed, subtotal))
        IGNORE NULLS) OVER (ORDER BY row_id)
FROM pos_export WHERE subtotal IS NOT NULL
