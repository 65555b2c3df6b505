-- uses: typed_rows
order_rows AS (
    SELECT *,
        max(CASE WHEN external_id IS NOT NULL THEN row_id END)
            OVER (PARTITION BY source ORDER BY row_id) AS order_row
    FROM typed_rows
),
order_lines AS (
    SELECT source, order_row, row_id, product_name, product_category,
        quantity_value AS quantity, pct_value AS discount_pct, subtotal_value AS subtotal
    FROM order_rows
    WHERE order_row IS NOT NULL AND subtotal_value IS NOT NULL
),
shop_orders AS (
    SELECT source, order_row, external_id,
        order_row = max(order_row) OVER (PARTITION BY source, external_id) AS is_latest,
        split_part(pos_name, ' ', 1) AS branch, date_value AS date, time_value AS ordered_at,
        status, customer, salesperson, total_value AS order_total,
        coalesce(line_count, 0) AS line_count, coalesce(amount, 0) AS amount
    FROM order_rows
    LEFT JOIN (
        SELECT source, order_row, count(*) AS line_count, sum(subtotal) AS amount
        FROM order_lines GROUP BY ALL
    ) USING (source, order_row)
    WHERE external_id IS NOT NULL
),
customer_orders AS (FROM shop_orders WHERE is_latest AND customer IS NOT NULL AND date IS NOT NULL)
