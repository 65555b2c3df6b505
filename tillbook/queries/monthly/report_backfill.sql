-- uses: export_source, report_days
SELECT strftime(date, '%Y-%m') AS year_month, * FROM report_days
