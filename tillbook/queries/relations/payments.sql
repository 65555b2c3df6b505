-- uses: payment_words
payments AS (
    SELECT once.*, split_part(pos_name, ' ', 1) AS branch,
        CASE WHEN journal IS NOT NULL THEN concat_ws('|',
            list_filter(bases, lambda word: contains(journal, word))[1],
            list_filter(subtypes, lambda word: contains(journal, word))[1]) END AS payment_type
    FROM (SELECT DISTINCT * FROM till_payments) AS once, payment_words
)
