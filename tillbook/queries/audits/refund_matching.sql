-- uses: export_source, shop_orders
WITH movements AS (
    SELECT row_id, customer, product_name, date, quantity
    FROM order_lines JOIN shop_orders USING (order_row)
    WHERE is_latest AND date IS NOT NULL
)
SELECT r.row_id, r.customer, r.product_name, r.date, p.row_id AS purchase_row_id,
    p.date AS purchase_date, CAST(r.date - p.date AS INTEGER) AS days_since
FROM (FROM movements WHERE quantity < 0) AS r
LEFT JOIN (FROM movements WHERE quantity > 0) AS p
    ON p.customer = r.customer AND p.product_name = r.product_name
    AND (p.date, p.row_id) < (r.date, r.row_id)
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY p.date DESC, p.row_id DESC) = 1
