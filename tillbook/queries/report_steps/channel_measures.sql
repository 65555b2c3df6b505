-- uses: export_source, channel_days
FROM channel_days
