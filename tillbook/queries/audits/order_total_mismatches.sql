-- uses: export_source, shop_orders
SELECT order_row, external_id, branch, date, o.order_total::DOUBLE AS order_total,
    o.amount::DOUBLE AS amount, (o.order_total - o.amount)::DOUBLE AS difference
FROM shop_orders AS o
WHERE abs(o.order_total - o.amount) > 0.005
