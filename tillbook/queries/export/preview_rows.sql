-- uses: export_source, cleaned_output
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, *
FROM cleaned_output
QUALIFY position <= 20
