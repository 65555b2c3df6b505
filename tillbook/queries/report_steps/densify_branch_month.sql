-- uses: export_source, july_days
FROM july_days
