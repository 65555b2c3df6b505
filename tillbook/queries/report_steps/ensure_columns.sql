-- uses: export_source, channel_days
SELECT branch, date, salesperson,
    if(count(d.cash) OVER () = 0, 0, d.cash) AS cash,
    if(count(d.card) OVER () = 0, 0, d.card) AS card,
    if(count(d.credit_note) OVER () = 0, 0, d.credit_note) AS credit_note
FROM (PIVOT paid ON name IN ('cash', 'card', 'credit_note') USING first(sales)) AS d
WHERE channel = 'grooming'
