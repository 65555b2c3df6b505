-- uses: export_source, lines
SELECT branch, salesperson, date, count(row_id) = 0 AS is_gap,
    coalesce(sum(COLUMNS(['total', 'loyalty', 'discount', 'refunds'])), 0)::DOUBLE
FROM (SELECT DISTINCT branch, salesperson FROM lines)
CROSS JOIN (SELECT DATE '2020-02-10' + CAST(n AS INTEGER) AS date FROM range(20) AS days(n))
LEFT JOIN lines USING (branch, salesperson, date)
GROUP BY branch, salesperson, date
