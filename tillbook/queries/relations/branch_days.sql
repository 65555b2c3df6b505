-- uses: lines
branch_days AS (
    SELECT source, branch, date,
        sum(total) FILTER (channel = 'product' AND payment_type = 'Cash') AS cash_p,
        sum(total) FILTER (channel = 'product' AND payment_type = 'Card') AS card_p,
        sum(total) FILTER (channel = 'product' AND payment_type = 'Credit|Note') AS credit_note_p,
        sum(total) FILTER (channel = 'product') AS total_p,
        sum(loyalty) FILTER (channel = 'product') AS loyalty_p,
        sum(discount) FILTER (channel = 'product') AS discount_p,
        sum(refunds) FILTER (channel = 'product') AS refunds_p,
        sum(total) FILTER (channel = 'grooming' AND payment_type = 'Cash') AS cash_g,
        sum(total) FILTER (channel = 'grooming' AND payment_type = 'Card') AS card_g,
        sum(total) FILTER (channel = 'grooming' AND payment_type = 'Credit|Note') AS credit_note_g,
        sum(total) FILTER (channel = 'grooming'
            AND payment_type NOT IN ('Cash', 'Card', 'Credit|Note')) AS other_g,
        sum(total) FILTER (channel = 'grooming') AS total_g,
        sum(loyalty) FILTER (channel = 'grooming') AS loyalty_g,
        sum(discount) FILTER (channel = 'grooming') AS discount_g,
        sum(refunds) FILTER (channel = 'grooming') AS refunds_g,
        sum(total) FILTER (channel = 'app') AS total_app,
        sum(loyalty) FILTER (channel = 'app') AS loyalty_app,
        sum(discount) FILTER (channel = 'app') AS discount_app,
        sum(refunds) FILTER (channel = 'app') AS refunds_app
    FROM lines GROUP BY ALL
),
sheet_days AS (
    SELECT source, branch, date, cash_p, card_p, credit_note_p, loyalty_p, discount_p, refunds_p,
        cash_g, card_g, credit_note_g, loyalty_g, discount_g, refunds_g, total_app AS app_total
    FROM branch_days
)
