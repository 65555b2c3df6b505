-- uses: lines
app_types AS (
    SELECT source, payment_type,
        CAST(row_number() OVER (
            PARTITION BY source ORDER BY date, branch, salesperson, payment_type
        ) AS INTEGER) AS position,
        date AS first_date, branch AS first_branch, salesperson AS first_salesperson
    FROM (
        FROM lines WHERE channel = 'app'
        QUALIFY row_number() OVER (
            PARTITION BY source, payment_type ORDER BY date, branch, salesperson) = 1
    )
)
