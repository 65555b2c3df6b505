-- uses: export_source, shop_orders
SELECT branch, CAST(isodow(date) AS INTEGER) AS weekday, CAST(hour(ordered_at) AS INTEGER) AS hour,
    count(*) AS order_count, sum(amount)::DOUBLE AS sales, sales / count(*) AS average_order
FROM shop_orders
WHERE is_latest AND branch IS NOT NULL AND date IS NOT NULL
GROUP BY branch, weekday, hour
