source_rows AS (SELECT 0 AS source, * FROM pos_export)
