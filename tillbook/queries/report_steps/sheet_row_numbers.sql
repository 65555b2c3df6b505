-- uses: export_source, july_days
SELECT branch, date, CAST(day(date) + 3 AS INTEGER) AS row_idx, total FROM july_days
