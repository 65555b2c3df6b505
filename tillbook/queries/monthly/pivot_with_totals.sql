-- uses: export_source, lines
SELECT channel, branch, date, salesperson,
    sum(total) FILTER (payment_type = 'Cash')::DOUBLE AS cash,
    sum(total) FILTER (payment_type = 'Card')::DOUBLE AS card,
    sum(total) FILTER (payment_type = 'Credit|Note')::DOUBLE AS credit_note,
    sum(total) FILTER (payment_type = 'Credit')::DOUBLE AS credit,
    sum(total) FILTER (payment_type = '')::DOUBLE AS unmatched,
    sum(total) FILTER (payment_type NOT IN ('Cash', 'Card', 'Credit|Note', 'Credit', ''))::DOUBLE
        AS other_types,
    sum(COLUMNS(['total', 'loyalty', 'discount', 'refunds']))::DOUBLE
FROM lines GROUP BY ALL
