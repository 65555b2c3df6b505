-- uses: export_source, cleaned_output
FROM cleaned_output
