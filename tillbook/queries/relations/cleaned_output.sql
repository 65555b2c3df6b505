-- uses: cleaned
cleaned_output AS (
    SELECT * EXCLUDE (source, date) REPLACE (
        order_total::DOUBLE AS order_total, unit_price::DOUBLE AS unit_price,
        discount_pct::DOUBLE AS discount_pct, discount_fixed::DOUBLE AS discount_fixed,
        subtotal::DOUBLE AS subtotal)
    FROM cleaned
)
