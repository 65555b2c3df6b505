-- uses: upload_files
source_rows AS (
    SELECT upload_id AS source, record_no AS row_id,
        v[1] AS external_id, v[2] AS pos_name, v[3] AS order_date, v[4] AS status,
        v[5] AS order_total, v[6] AS customer, v[7] AS salesperson, v[8] AS journal,
        v[9] AS product_name, v[10] AS product_category, v[11] AS unit_price, v[12] AS quantity,
        v[13] AS discount_pct, v[14] AS discount_fixed, v[15] AS subtotal
    FROM (
        SELECT upload_id, record_no,
            list_transform(places, lambda place: CASE WHEN fields[place] NOT IN (
                '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ) THEN fields[place] END) AS v
        FROM upload_records JOIN upload_files USING (upload_id)
        WHERE fault IS NULL AND record_no > 0
    )
)
