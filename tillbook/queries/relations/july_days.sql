-- uses: lines
july_days AS (
    SELECT branch, date, count(row_id) = 0 AS is_gap,
        coalesce(sum(COLUMNS(['total', 'loyalty', 'discount', 'refunds'])), 0)::DOUBLE
    FROM (SELECT DISTINCT branch FROM lines)
    CROSS JOIN (SELECT DATE '2021-07-01' + CAST(n AS INTEGER) AS date FROM range(31) AS days(n))
    LEFT JOIN lines USING (branch, date)
    GROUP BY branch, date
)
