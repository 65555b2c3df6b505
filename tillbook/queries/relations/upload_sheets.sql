-- uses: verdicts, branch_days
upload_sheets AS (
    SELECT upload_id, year_month, branch, date, coalesce(COLUMNS('_p$|_g$|^app_total$'), 0)::DOUBLE
    FROM period_days
    JOIN (SELECT DISTINCT source, branch FROM lines) ON source = upload_id
    LEFT JOIN sheet_days USING (source, branch, date)
    WHERE upload_id IN (SELECT upload_id FROM verdicts WHERE verdict = 'accepted')
),
sheets AS (SELECT upload_id AS source, * FROM upload_sheets)
