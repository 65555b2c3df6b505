-- uses: upload_source, shop_orders
WITH newest AS (
    SELECT source, order_row, external_id
    FROM shop_orders JOIN export_uploads ON upload_id = source
    QUALIFY row_number() OVER (
        PARTITION BY external_id ORDER BY uploaded_at DESC, source DESC, order_row DESC) = 1
)
SELECT newest.external_id,
    row_number() OVER (PARTITION BY source, order_row ORDER BY row_id) AS line_no,
    source AS upload_id, pos_name, order_date, status, order_total, customer, salesperson, journal,
    product_name, product_category, unit_price, quantity, discount_pct, discount_fixed, subtotal
FROM order_rows JOIN newest USING (source, order_row)
