-- uses: export_source, lines
SELECT branch, date, channel, count(*) AS line_count,
    sum(COLUMNS(['total', 'loyalty', 'discount', 'refunds']))::DOUBLE
FROM lines GROUP BY ALL
