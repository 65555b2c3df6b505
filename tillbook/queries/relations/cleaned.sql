-- uses: typed_rows
cleaned AS (
    SELECT source, row_id,
        last_value(external_id IGNORE NULLS) OVER w AS external_id,
        last_value(pos_name IGNORE NULLS) OVER w AS pos_name,
        last_value(order_date IGNORE NULLS) OVER w AS order_date,
        last_value(status IGNORE NULLS) OVER w AS status,
        (last_value(CASE WHEN order_total IS NOT NULL THEN [total_value] END IGNORE NULLS)
            OVER w)[1] AS order_total,
        last_value(customer IGNORE NULLS) OVER w AS customer,
        last_value(salesperson IGNORE NULLS) OVER w AS salesperson,
        last_value(journal IGNORE NULLS) OVER w AS journal,
        last_value(product_name IGNORE NULLS) OVER w AS product_name,
        last_value(product_category IGNORE NULLS) OVER w AS product_category,
        price_value AS unit_price,
        units AS quantity,
        pct_value AS discount_pct,
        fixed_value AS discount_fixed,
        subtotal_value AS subtotal,
        (last_value(CASE WHEN order_date IS NOT NULL THEN [date_value] END IGNORE NULLS)
            OVER w)[1] AS date
    FROM typed_rows
    WHERE typed_rows.subtotal IS NOT NULL
    WINDOW w AS (PARTITION BY source ORDER BY row_id)
)
