-- uses: shop_orders
baskets AS (
    SELECT DISTINCT order_row, product_name
    FROM order_lines JOIN shop_orders USING (order_row)
    WHERE is_latest AND subtotal > 0 AND product_name IS NOT NULL
)
