-- uses: upload_sheets
FROM upload_sheets
