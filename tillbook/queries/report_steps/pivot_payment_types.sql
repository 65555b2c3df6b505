-- uses: export_source, channel_days
PIVOT paid ON name USING first(sales)
