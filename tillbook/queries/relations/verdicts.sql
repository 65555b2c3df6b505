-- uses: upload_source, periods, lines
verdicts AS (
    SELECT upload_id, periods.year_month,
        (SELECT count(*) FROM source_rows WHERE source = upload_id) AS record_count,
        (SELECT count(reason) FROM classified WHERE source = upload_id) AS rejected_count,
        (SELECT count(*) FROM lines WHERE source = upload_id) AS line_count,
        CASE WHEN periods.year_month IS NULL THEN 'bad_period'
            WHEN fault IS NOT NULL THEN 'unreadable'
            WHEN upload_id IN (SELECT source FROM classified WHERE reason <> 'missing_key')
                THEN 'bad_rows'
            WHEN upload_id NOT IN (SELECT source FROM lines) THEN 'no_lines'
            ELSE 'accepted' END AS verdict
    FROM periods JOIN upload_files USING (upload_id)
)
