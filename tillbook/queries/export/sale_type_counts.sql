-- uses: export_source, lines
SELECT sale_type, count(*) AS line_count,
    CAST(row_number() OVER (ORDER BY count(*) DESC, sale_type) AS INTEGER) AS position
FROM lines GROUP BY sale_type
