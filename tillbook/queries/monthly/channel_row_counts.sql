-- uses: export_source, totals
SELECT count(*) FILTER (sale_type = 'Product') AS product_rows,
    count(*) FILTER (sale_type = 'Grooming') AS grooming_rows,
    count(*) FILTER (sale_type NOT IN ('Product', 'Grooming')) AS app_rows,
    count(*) AS all_rows
FROM totals
