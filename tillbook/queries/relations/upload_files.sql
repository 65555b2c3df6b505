upload_texts AS (
    SELECT upload_id, file_name, regexp_replace(csv_text, '^\x{FEFF}', '') AS text
    FROM export_uploads
),
upload_records AS (
    SELECT upload_id, record_no,
        list_transform(
            regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (
        SELECT upload_id, unnest(records) AS record,
            generate_subscripts(records, 1) - 1 AS record_no
        FROM (
            SELECT upload_id,
                list_filter(
                    regexp_extract_all(
                        text || chr(13) || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1),
                    lambda record: record <> '') AS records
            FROM upload_texts
        )
    )
),
upload_files AS (
    SELECT upload_id, file_name,
        list_transform(
            ['External ID', 'Point of Sale Name', 'Order Date', 'Status', 'Total', 'Customer/Name',
             'Salesperson/Name', 'Payments/Journal/Journal Name', 'Order Lines/Product/Name',
             'Order Lines/Product/Product Category', 'Order Lines/Unit Price',
             'Order Lines/Quantity', 'Order Lines/Discount (%)', 'Order Lines/Discount Fixed',
             'Order Lines/Subtotal'],
            lambda heading: list_position(header, heading)) AS places,
        CASE WHEN text IS NULL THEN 'no_text'
            WHEN list_count(places) < 15 THEN 'missing_heading'
            WHEN NOT regexp_full_match(text || ',', '((("[^"]*")+|[^",\n]*)(,|\r?\n))*')
                THEN 'broken_quoting'
            WHEN widest > len(header) THEN 'long_record' END AS fault
    FROM upload_texts
    LEFT JOIN (
        SELECT upload_id, arg_min(fields, record_no) AS header, max(len(fields)) AS widest
        FROM upload_records GROUP BY upload_id
    ) USING (upload_id)
)
