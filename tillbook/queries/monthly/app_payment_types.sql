-- uses: export_source, app_types
SELECT * EXCLUDE (source) FROM app_types
