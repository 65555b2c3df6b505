-- uses: export_source, report_days
SELECT *, app_total AS app_shown FROM july_report
