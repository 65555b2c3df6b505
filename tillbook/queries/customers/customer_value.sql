-- uses: export_source, shop_orders
SELECT customer, max(date) AS last_date, count(*) AS order_count, sum(amount)::DOUBLE AS spend,
    CAST(1 + 5 * (rank() OVER (ORDER BY max(date)) - 1) // count(*) OVER () AS INTEGER)
        AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER () AS INTEGER)
        AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY sum(amount)) - 1) // count(*) OVER () AS INTEGER)
        AS spend_score
FROM customer_orders GROUP BY customer
