-- uses: export_source, classified
SELECT row_id, reason, external_id, order_date FROM classified WHERE reason IS NOT NULL
