-- uses: export_source, lines, targets
WITH days AS (
    SELECT branch, year_month, last_day - CAST(unnest(range(day(last_day))) AS INTEGER) AS date
    FROM (SELECT DISTINCT branch, year_month, last_day(date) AS last_day FROM lines)
), running AS (
    SELECT branch, year_month, date, coalesce(sum(total), 0) AS sold,
        sum(sold) OVER (PARTITION BY branch, year_month ORDER BY date)::DOUBLE AS month_to_date
    FROM days LEFT JOIN lines USING (branch, year_month, date)
    GROUP BY branch, year_month, date
)
SELECT branch, date, sold::DOUBLE AS sales, month_to_date,
    month_to_date * day(last_day(date)) / day(date) AS projected,
    target::DOUBLE * day(date) / day(last_day(date)) AS target_to_date
FROM running LEFT JOIN branch_targets USING (branch, year_month)
