-- uses: export_source, typed_rows
SELECT DISTINCT order_date[:7] AS year_month, date_trunc('month', date_value)::DATE AS first_day,
    last_day(date_value) AS last_day
FROM typed_rows WHERE date_value IS NOT NULL
