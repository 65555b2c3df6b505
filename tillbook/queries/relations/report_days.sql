-- uses: branch_days
report_days AS (
    SELECT branch, date, coalesce(COLUMNS('_p$|_g$|^app_total$'), 0)::DOUBLE
    FROM (SELECT DISTINCT branch FROM lines)
    CROSS JOIN (SELECT DATE '2020-01-01' + CAST(n AS INTEGER) AS date FROM range(731) AS days(n))
    LEFT JOIN sheet_days USING (branch, date)
),
july_report AS (FROM report_days WHERE date BETWEEN DATE '2021-07-01' AND DATE '2021-07-31')
