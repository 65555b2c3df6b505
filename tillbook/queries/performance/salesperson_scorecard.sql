-- uses: export_source, lines
SELECT branch, year_month, salesperson, count(DISTINCT date) AS days_worked,
    sum(total)::DOUBLE AS sales, sum(if(channel = 'grooming', total, 0))::DOUBLE AS grooming_sales,
    sum(l.discount)::DOUBLE AS discount, sum(refunds)::DOUBLE AS refunds,
    CASE WHEN sum(total) > 0 THEN sum(l.discount)::DOUBLE / sales END AS discount_rate,
    CAST(rank() OVER (PARTITION BY branch, year_month ORDER BY sum(total) DESC) AS INTEGER)
        AS sales_rank
FROM lines AS l GROUP BY branch, year_month, salesperson
