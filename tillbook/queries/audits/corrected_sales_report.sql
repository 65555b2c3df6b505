-- uses: export_source, lines, shop_orders
WITH corrected AS (
    SELECT coalesce(o.branch, l.branch) AS branch, coalesce(o.date, l.date) AS date,
        channel, payment_type, total, loyalty, discount, refunds
    FROM lines AS l
    JOIN (SELECT row_id, order_row FROM order_rows) USING (row_id)
    LEFT JOIN shop_orders AS o USING (order_row)
    WHERE is_latest IS NOT FALSE AND o.status IS DISTINCT FROM 'Cancelled'
), days AS (
    SELECT branch, date, channel,
        sum(total) FILTER (payment_type = 'Cash') AS cash,
        sum(total) FILTER (payment_type = 'Card') AS card,
        sum(total) FILTER (payment_type = 'Credit|Note') AS credit_note,
        sum(COLUMNS(['total', 'loyalty', 'discount', 'refunds']))
    FROM corrected GROUP BY ALL
), sheet AS (
    SELECT branch, date,
        p.cash AS cash_p, p.card AS card_p, p.credit_note AS credit_note_p,
        p.loyalty AS loyalty_p, p.discount AS discount_p, p.refunds AS refunds_p,
        g.cash AS cash_g, g.card AS card_g, g.credit_note AS credit_note_g,
        g.loyalty AS loyalty_g, g.discount AS discount_g, g.refunds AS refunds_g,
        a.total AS app_total
    FROM (SELECT DISTINCT branch FROM corrected)
    CROSS JOIN (SELECT DATE '2021-07-01' + CAST(n AS INTEGER) AS date FROM range(31) AS july(n))
    LEFT JOIN (FROM days WHERE channel = 'product') AS p USING (branch, date)
    LEFT JOIN (FROM days WHERE channel = 'grooming') AS g USING (branch, date)
    LEFT JOIN (FROM days WHERE channel = 'app') AS a USING (branch, date)
)
SELECT branch, date, coalesce(COLUMNS('_p$|_g$|^app_total$'), 0)::DOUBLE FROM sheet
