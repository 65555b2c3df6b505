-- uses: export_source, lines
SELECT column_name, value, min(row_id) AS first_row_id,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY min(row_id)) AS INTEGER) AS position
FROM lines UNPIVOT (value FOR column_name IN (branch, journal, payment_type))
GROUP BY column_name, value
