-- uses: upload_source
SELECT source AS upload_id, row_id AS record_no, * EXCLUDE (source, row_id) FROM source_rows
