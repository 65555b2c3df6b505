-- uses: month_names
targets AS (
    SELECT branch, printf('%s-%02d', target_year, month_no) AS year_month, channel,
        TRY_CAST(digits AS DECIMAL(18,3)) AS target
    FROM (SELECT *, trim(replace(target_text, '''', ''), ' ') AS digits FROM monthly_targets)
    JOIN month_names ON month_name = target_month
    WHERE branch IS NOT NULL AND channel IS NOT NULL
        AND regexp_full_match(target_year, '[1-9][0-9]{3}')
        AND regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND abs(TRY_CAST(digits AS DOUBLE)) < 1e9
    QUALIFY row_number() OVER (
        PARTITION BY branch, target_year, month_no, channel ORDER BY entered_at DESC, target_id DESC
    ) = 1
),
branch_targets AS (SELECT branch, year_month, sum(target) AS target FROM targets GROUP BY ALL)
