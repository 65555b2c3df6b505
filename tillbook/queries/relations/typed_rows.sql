typed_rows AS (
    SELECT *,
        list_transform(digits, lambda d: CAST(d AS DECIMAL(18,3))) AS amounts,
        amounts[1] AS total_value,
        amounts[2] AS price_value,
        amounts[3] AS quantity_value,
        amounts[4] AS pct_value,
        amounts[5] AS fixed_value,
        amounts[6] AS subtotal_value,
        CAST(trunc(CAST(digits[3] AS DECIMAL(38,28))) AS INTEGER) AS units,
        CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND order_date NOT LIKE '0000%'
            THEN TRY_CAST(order_date[:10] AS DATE) END AS date_value,
        CASE WHEN date_value IS NOT NULL
            AND regexp_full_match(order_date[11:], ' ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(order_date AS TIMESTAMP) END AS time_value
    FROM (
        SELECT *,
            list_transform(
                list_transform(
                    [order_total, coalesce(unit_price, '0'), coalesce(quantity, '0'),
                     coalesce(discount_pct, '0'), coalesce(discount_fixed, '0'), subtotal],
                    lambda t: trim(replace(t, '''', ''), ' ')),
                lambda t: CASE
                    WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND abs(TRY_CAST(t AS DOUBLE)) < 1e9 THEN t END
            ) AS digits
        FROM source_rows
    )
)
