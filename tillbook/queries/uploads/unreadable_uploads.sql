-- uses: upload_files
SELECT upload_id, file_name, fault FROM upload_files WHERE fault IS NOT NULL
