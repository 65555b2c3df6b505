SELECT row_id,
    coalesce(COLUMNS(['unit_price', 'quantity', 'discount_pct', 'discount_fixed', 'subtotal']), '0')
FROM pos_export AS e WHERE e.subtotal IS NOT NULL
