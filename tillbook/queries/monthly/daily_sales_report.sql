-- uses: export_source, report_days
FROM july_report
