SELECT upload_id,
    first_value(upload_id) OVER copies AS original_id,
    count(*) OVER (PARTITION BY csv_text) AS copy_count,
    month_select IS NOT DISTINCT FROM first_value(month_select) OVER copies
        AND year_select IS NOT DISTINCT FROM first_value(year_select) OVER copies AS same_request
FROM export_uploads
WHERE csv_text IS NOT NULL
WINDOW copies AS (PARTITION BY csv_text ORDER BY uploaded_at, upload_id)
QUALIFY upload_id <> original_id
