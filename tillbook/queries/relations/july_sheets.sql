-- uses: export_source, report_days
sheets AS (SELECT 0 AS source, * FROM july_report)
