-- uses: month_names
periods AS (
    SELECT upload_id, month_select, year_select,
        CASE WHEN regexp_full_match(year_select, '[1-9][0-9]{3}')
            THEN make_date(CAST(year_select AS BIGINT), month_no, 1) END AS first_day,
        CAST(first_day AS VARCHAR)[:7] AS year_month,
        last_day(first_day) AS last_day
    FROM export_uploads LEFT JOIN month_names ON month_name = month_select
),
period_days AS (
    SELECT upload_id, year_month, first_day + CAST(unnest(range(day(last_day))) AS INTEGER) AS date
    FROM periods
)
