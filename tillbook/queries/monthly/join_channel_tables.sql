-- uses: export_source, channel_days
SELECT branch, date, salesperson,
    total_p IS NOT NULL AS has_p,
    coalesce(COLUMNS('^(total|loyalty|discount|refunds)_p$'), 0),
    total_g IS NOT NULL AS has_g,
    coalesce(COLUMNS('^(total|loyalty|discount|refunds)_g$'), 0),
    total_app IS NOT NULL AS has_app,
    coalesce(COLUMNS('^(total|loyalty|discount|refunds)_app$'), 0)
FROM (
    SELECT branch, date, salesperson, COLUMNS('total|loyalty|discount|refunds') AS "\0_p"
    FROM channel_days WHERE channel = 'product'
)
FULL JOIN (
    SELECT branch, date, salesperson, COLUMNS('total|loyalty|discount|refunds') AS "\0_g"
    FROM channel_days WHERE channel = 'grooming'
) USING (branch, date, salesperson)
FULL JOIN (
    SELECT branch, date, salesperson, COLUMNS('total|loyalty|discount|refunds') AS "\0_app"
    FROM channel_days WHERE channel = 'app'
) USING (branch, date, salesperson)
