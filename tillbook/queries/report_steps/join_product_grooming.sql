-- uses: export_source, channel_days
FROM (
    SELECT branch, date, salesperson,
        COLUMNS(* EXCLUDE (channel, branch, date, salesperson)) AS "\0_p"
    FROM (PIVOT (FROM paid WHERE channel = 'product') ON name USING first(sales))
    JOIN channel_days USING (channel, branch, date, salesperson)
)
FULL JOIN (
    SELECT branch, date, salesperson,
        COLUMNS(* EXCLUDE (channel, branch, date, salesperson)) AS "\0_g"
    FROM (PIVOT (FROM paid WHERE channel = 'grooming') ON name USING first(sales))
    JOIN channel_days USING (channel, branch, date, salesperson)
) USING (branch, date, salesperson)
