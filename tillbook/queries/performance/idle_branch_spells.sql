-- uses: export_source, lines
WITH days AS (
    SELECT branch, opened + CAST(unnest(range(latest - opened + 1)) AS INTEGER) AS date, latest
    FROM (
        SELECT branch, min(date) AS opened, max(max(date)) OVER () AS latest
        FROM lines GROUP BY branch
    )
), idle AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY branch ORDER BY date) AS INTEGER) AS run
    FROM days ANTI JOIN lines USING (branch, date)
)
SELECT branch, min(date) AS first_day, max(date) AS last_day,
    CAST(count(*) AS INTEGER) AS day_count, bool_or(date = latest) AS is_open
FROM idle GROUP BY branch, run HAVING count(*) >= 3
