-- uses: export_source, lines, shop_orders
SELECT l.branch, year_month, sum(total)::DOUBLE AS reported,
    sum(if(NOT is_latest, total, 0))::DOUBLE AS repeated,
    sum(if(is_latest AND o.status = 'Cancelled', total, 0))::DOUBLE AS cancelled,
    sum(if(NOT is_latest OR o.status = 'Cancelled', 0, total))::DOUBLE AS remaining
FROM lines AS l
JOIN (SELECT row_id, order_row FROM order_rows) USING (row_id)
LEFT JOIN shop_orders AS o USING (order_row)
GROUP BY ALL
