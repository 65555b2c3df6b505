-- uses: export_source, shop_orders
WITH visits AS (
    SELECT DISTINCT customer, date
    FROM customer_orders JOIN order_lines USING (order_row)
    WHERE date <= DATE '2021-12-31' AND product_category = 'Grooming Service' AND subtotal > 0
)
SELECT customer, count(*) AS visit_count, max(date) AS last_visit,
    median(gap)::DOUBLE AS median_gap,
    DATE '2021-12-31' - max(date) > 2 * median(gap) AS is_overdue
FROM (SELECT *, date - lag(date) OVER (PARTITION BY customer ORDER BY date) AS gap FROM visits)
GROUP BY customer HAVING count(*) > 1
