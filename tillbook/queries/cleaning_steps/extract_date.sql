-- uses: export_source, typed_rows
SELECT row_id, order_date, date_value AS date FROM typed_rows WHERE order_date IS NOT NULL
