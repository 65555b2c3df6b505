-- uses: export_source, lines
WITH monthly AS (
    SELECT branch, channel, year_month, year(date) * 12 + month(date) AS n, sum(total) AS sold
    FROM lines GROUP BY ALL
)
SELECT t.branch, t.channel, t.year_month, t.sold::DOUBLE AS sales,
    m.sold::DOUBLE AS prior_month_sales, y.sold::DOUBLE AS prior_year_sales,
    CASE WHEN m.sold > 0 THEN (t.sold - m.sold)::DOUBLE / m.sold::DOUBLE END AS month_growth,
    CASE WHEN y.sold > 0 THEN (t.sold - y.sold)::DOUBLE / y.sold::DOUBLE END AS year_growth
FROM monthly AS t
LEFT JOIN monthly AS m ON m.branch = t.branch AND m.channel = t.channel AND m.n = t.n - 1
LEFT JOIN monthly AS y ON y.branch = t.branch AND y.channel = t.channel AND y.n = t.n - 12
