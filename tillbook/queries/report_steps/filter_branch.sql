-- uses: export_source, lines
SELECT branch, date, sum(COLUMNS(['total', 'loyalty', 'discount', 'refunds']))::DOUBLE
FROM lines WHERE branch = 'Velmora' GROUP BY ALL
