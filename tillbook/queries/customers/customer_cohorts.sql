-- uses: export_source, shop_orders
WITH paying AS (
    SELECT *, min(date) OVER (PARTITION BY customer) AS first_date,
        CAST(first_date AS VARCHAR)[:7] AS cohort
    FROM customer_orders WHERE amount > 0
)
SELECT cohort, CAST(datediff('month', first_date, date) AS INTEGER) AS months_later, cohort_size,
    count(DISTINCT customer) AS active_customers, active_customers / cohort_size AS retention,
    sum(amount)::DOUBLE AS sales
FROM paying
JOIN (SELECT cohort, count(DISTINCT customer) AS cohort_size FROM paying GROUP BY ALL)
    USING (cohort)
GROUP BY cohort, months_later, cohort_size
