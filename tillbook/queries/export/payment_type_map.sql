-- uses: export_source, journals
SELECT journal, payment_type, row_count FROM journals
