-- uses: export_source, lines, targets
SELECT branch, year_month, channel, coalesce(sold, 0)::DOUBLE AS sales, t.target::DOUBLE AS target,
    CASE WHEN t.target > 0 THEN sales / t.target::DOUBLE END AS attainment
FROM (SELECT branch, year_month, channel, sum(total) AS sold FROM lines GROUP BY ALL)
FULL JOIN targets AS t USING (branch, year_month, channel)
