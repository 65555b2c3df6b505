-- uses: export_source, lines
SELECT p.period, b.branch, c.channel, count(*) AS line_count,
    sum(COLUMNS(['total', 'loyalty', 'discount', 'refunds']))::DOUBLE
FROM lines AS l,
    unnest([year_month, year_month[:4] || '-Q' || quarter(date), year_month[:4], 'all'])
        AS p(period),
    unnest([l.branch, NULL]) AS b(branch),
    unnest([l.channel, 'all']) AS c(channel)
GROUP BY ALL
