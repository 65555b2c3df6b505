SELECT row_id,
    replace(COLUMNS(['order_total', 'unit_price', 'quantity', 'discount_pct', 'discount_fixed',
                     'subtotal']), '''', '')
FROM pos_export
