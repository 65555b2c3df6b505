-- uses: periods
SELECT upload_id, month_select, year_select, year_month FROM periods
