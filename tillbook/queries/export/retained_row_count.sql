-- uses: export_source, classified
SELECT (SELECT count(*) FROM pos_export) AS raw_rows,
    (SELECT count(*) FROM pos_export WHERE subtotal IS NULL) AS no_subtotal,
    count(*) FILTER (exclusion = 'gift_coupon') AS gift_coupon,
    count(*) FILTER (exclusion = 'bathclub') AS bathclub,
    count(reason) AS rejected,
    count(*) FILTER (exclusion IS NULL AND reason IS NULL) AS retained
FROM classified
