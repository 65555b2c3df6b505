-- uses: export_source, lines, shop_orders
SELECT row_id, order_row, l.branch AS booked_branch, o.branch AS own_branch,
    l.date AS booked_date, o.date AS own_date,
    l.salesperson AS booked_salesperson, o.salesperson AS own_salesperson, total::DOUBLE AS total
FROM lines AS l
JOIN (SELECT row_id, order_row FROM order_rows) USING (row_id)
JOIN shop_orders AS o USING (order_row)
WHERE l.branch <> o.branch OR l.date <> o.date OR l.salesperson <> o.salesperson
