-- uses: export_source, typed_rows
SELECT row_id, product_name, subtotal_value::DOUBLE AS subtotal, worked_out::DOUBLE AS expected,
    (subtotal_value - worked_out)::DOUBLE AS difference
FROM (
    SELECT *, CAST(price_value AS DECIMAL(38,3)) * quantity_value * (100 - pct_value) * 0.01
        - fixed_value AS worked_out
    FROM typed_rows
)
WHERE abs(subtotal_value - worked_out) > 0.005
