-- uses: cleaned, journals
classified AS (
    SELECT cleaned.*, payment_type,
        split_part(pos_name, ' ', 1) AS branch,
        CAST(date AS VARCHAR)[:7] AS year_month,
        CASE WHEN contains(product_name, 'Gift-Coupon') THEN 'gift_coupon'
            WHEN contains(product_category, 'Service-Bathclub') THEN 'bathclub' END AS exclusion,
        CASE WHEN exclusion IS NOT NULL THEN NULL
            WHEN unit_price + quantity + discount_pct + discount_fixed + subtotal IS NULL
                THEN 'bad_number'
            WHEN product_name || product_category || order_date || journal IS NULL
                THEN 'missing_field'
            WHEN date IS NULL THEN 'bad_date'
            WHEN pos_name || salesperson IS NULL THEN 'missing_key' END AS reason,
        CASE WHEN product_category = 'Grooming Service' THEN 'grooming'
            WHEN payment_type IN ('Cash', 'Card', 'Credit|Note') THEN 'product'
            ELSE 'app' END AS channel
    FROM cleaned LEFT JOIN journals USING (journal)
)
