-- uses: periods
SELECT upload_id, date FROM period_days
