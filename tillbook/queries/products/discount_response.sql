-- uses: export_source, lines
SELECT product_category, count(*) AS line_count,
    regr_slope(quantity, discount_pct) AS slope,
    regr_intercept(quantity, discount_pct) AS intercept,
    CASE WHEN count(DISTINCT quantity) > 1 THEN regr_r2(quantity, discount_pct) END AS r_squared
FROM lines
WHERE unit_price > 0 AND quantity > 0
GROUP BY product_category
HAVING count(*) >= 30 AND count(DISTINCT discount_pct) > 1
