-- uses: export_source, cleaned_output
FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id))) FROM pos_export)
    UNPIVOT (raw_nulls FOR column_name IN (COLUMNS(*))) AS raw
JOIN (
    FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id))) FROM cleaned_output)
        UNPIVOT (clean_nulls FOR column_name IN (COLUMNS(*)))
) USING (column_name)
