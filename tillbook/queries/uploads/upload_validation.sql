-- uses: verdicts
SELECT upload_id, verdict, record_count, rejected_count, line_count FROM verdicts
