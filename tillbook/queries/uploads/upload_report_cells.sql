-- uses: upload_sheets, cells
SELECT source AS upload_id, * EXCLUDE (source) FROM cells
