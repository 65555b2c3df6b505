-- uses: periods
SELECT upload_id, year_month, first_day, last_day, CAST(day(last_day) AS INTEGER) AS day_count
FROM periods
