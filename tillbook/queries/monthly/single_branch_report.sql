-- uses: export_source, branch_days
SELECT branch, date, coalesce(COLUMNS('_p$|_g$|^app_total$'), 0)::DOUBLE
FROM (
    SELECT 'Velmora' AS branch, DATE '2021-07-01' + CAST(n AS INTEGER) AS date
    FROM range(31) AS days(n)
)
LEFT JOIN sheet_days USING (branch, date)
