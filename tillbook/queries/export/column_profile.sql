SELECT column_name, CAST(place AS INTEGER) AS position,
    CASE WHEN bool_and(
        regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    ) IS FALSE THEN 'text' ELSE 'number' END AS apparent_type,
    count(value) AS non_null_count,
    (SELECT count(*) FROM pos_export) AS row_count
FROM unnest(
    ['external_id', 'pos_name', 'order_date', 'status', 'order_total', 'customer',
     'salesperson', 'journal', 'product_name', 'product_category', 'unit_price', 'quantity',
     'discount_pct', 'discount_fixed', 'subtotal']
) WITH ORDINALITY AS names(column_name, place)
LEFT JOIN (
    FROM pos_export UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
) USING (column_name)
GROUP BY column_name, place
