-- uses: export_source, journals
SELECT row_id, journal, payment_type FROM pos_export JOIN journals USING (journal)
