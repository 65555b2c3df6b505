-- uses: payment_words
journals AS (
    SELECT journal, row_count,
        concat_ws('|',
            list_filter(bases, lambda word: contains(journal, word))[1],
            list_filter(subtypes, lambda word: contains(journal, word))[1]) AS payment_type
    FROM payment_words, (
        SELECT journal, count(*) AS row_count
        FROM source_rows WHERE journal IS NOT NULL GROUP BY journal
    )
)
