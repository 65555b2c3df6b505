-- uses: upload_source, shop_orders
SELECT external_id, upload_id, lag(upload_id) OVER w AS previous_upload_id,
    lag(status) OVER w AS old_status, status AS new_status,
    lag(line_count) OVER w AS old_line_count, line_count AS new_line_count,
    lag(amount::DOUBLE) OVER w AS old_amount, amount::DOUBLE AS new_amount
FROM shop_orders JOIN export_uploads ON upload_id = source
WHERE is_latest
WINDOW w AS (PARTITION BY external_id ORDER BY uploaded_at, upload_id)
QUALIFY previous_upload_id IS NOT NULL AND (old_status IS DISTINCT FROM new_status
    OR old_line_count <> new_line_count OR old_amount <> new_amount)
