-- uses: export_source, shop_orders
SELECT order_row, external_id, is_latest, branch, date, status, customer, salesperson,
    order_total::DOUBLE AS order_total, line_count, amount::DOUBLE AS amount
FROM shop_orders
