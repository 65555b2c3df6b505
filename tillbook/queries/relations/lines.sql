-- uses: classified
lines AS (
    SELECT *,
        CASE channel WHEN 'grooming' THEN 'Grooming' WHEN 'product' THEN 'Product'
            ELSE payment_type END AS sale_type,
        subtotal AS total,
        CAST(CAST(unit_price AS DECIMAL(28,3)) * quantity AS DECIMAL(22,3)) AS gross,
        contains(product_name, 'Loyalty') AND contains(product_category, 'Discount') AS is_loyalty,
        CASE WHEN unit_price < 0 AND is_loyalty THEN -gross ELSE 0 END AS loyalty,
        CASE WHEN unit_price < 0 AND NOT is_loyalty THEN -gross ELSE 0 END AS price_discount,
        gross * CAST(discount_pct * 0.01 AS DECIMAL(13,5)) AS percent_discount,
        price_discount + percent_discount + discount_fixed AS discount,
        CASE WHEN unit_price >= 0 AND quantity < 0 THEN -gross ELSE 0 END AS refunds
    FROM classified
    WHERE exclusion IS NULL AND reason IS NULL
)
