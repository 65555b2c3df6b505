-- uses: export_source, channel_days
FROM (PIVOT paid ON name USING first(sales))
JOIN channel_days USING (channel, branch, date, salesperson)
