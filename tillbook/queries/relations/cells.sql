-- uses: app_types
sheet_rows AS (
    SELECT *, 26 + (SELECT count(*) FROM app_types AS a WHERE a.source = s.source) AS total_column
    FROM sheets AS s
),
cells(source, branch, row_idx, col_idx, num_value, text_value) AS (
    SELECT source, branch, CAST(r AS INTEGER), CAST(c AS INTEGER), CAST(n AS DOUBLE), t
    FROM (
        SELECT source, branch, day(date) + 3 AS r, 1 AS c, NULL::DOUBLE AS n, date::VARCHAR AS t
        FROM sheet_rows
        UNION ALL
        SELECT source, branch, day(date) + 3,
            unnest([4, 5, 6, 7, 8, 9, 12, 13, 14, 15, 16, 17, total_column]),
            unnest([cash_p, card_p, credit_note_p, loyalty_p, discount_p, refunds_p,
                    cash_g, card_g, credit_note_g, loyalty_g, discount_g, refunds_g, app_total]),
            NULL
        FROM sheet_rows
        UNION ALL
        SELECT source, branch, day(date) + 3, 25 + position, coalesce(sum(total), 0)::DOUBLE, NULL
        FROM sheet_rows JOIN app_types USING (source)
        LEFT JOIN (FROM lines WHERE channel = 'app') USING (source, branch, date, payment_type)
        GROUP BY source, branch, date, position
        UNION ALL
        SELECT DISTINCT source, branch, 3, 25 + position, NULL, payment_type
        FROM sheet_rows JOIN app_types USING (source)
        UNION ALL
        SELECT DISTINCT source, branch, 3, total_column, NULL, 'Total' FROM sheet_rows
    )
)
