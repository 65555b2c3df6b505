-- uses: export_source, report_days
WITH shared AS (
    SELECT payment_type FROM lines WHERE channel = 'product'
    INTERSECT
    SELECT payment_type FROM lines WHERE channel = 'grooming'
), shown AS (
    SELECT branch, date, sum(total) AS app_shown
    FROM lines
    WHERE channel = 'app'
        AND payment_type NOT IN (SELECT payment_type FROM lines WHERE channel = 'grooming')
    GROUP BY ALL
)
SELECT * REPLACE (
    if('Cash' IN (FROM shared), cash_p, 0) AS cash_p,
    if('Cash' IN (FROM shared), cash_g, 0) AS cash_g,
    if('Card' IN (FROM shared), card_p, 0) AS card_p,
    if('Card' IN (FROM shared), card_g, 0) AS card_g,
    if('Credit|Note' IN (FROM shared), credit_note_p, 0) AS credit_note_p,
    if('Credit|Note' IN (FROM shared), credit_note_g, 0) AS credit_note_g,
    coalesce(app_shown, 0)::DOUBLE AS app_shown)
FROM july_report LEFT JOIN shown USING (branch, date)
