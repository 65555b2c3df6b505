-- uses: export_source, classified
SELECT branch, year_month,
    CASE WHEN exclusion IS NOT NULL THEN exclusion
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN channel = 'grooming' AND payment_type NOT IN ('Cash', 'Card', 'Credit|Note')
            THEN 'grooming_unshown'
        ELSE 'shown' END AS outcome,
    count(*) AS row_count, coalesce(sum(subtotal), 0)::DOUBLE AS amount
FROM classified GROUP BY ALL
