-- uses: export_source, typed_rows
SELECT row_id, quantity, units FROM typed_rows WHERE quantity IS NOT NULL
