-- uses: export_source, lines
SELECT branch, product_name, sold::DOUBLE AS sales,
    so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN so_far - sold < 0.8 * whole THEN 'A' WHEN so_far - sold < 0.95 * whole THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT branch, product_name, sum(total) AS sold,
        sum(sold) OVER (PARTITION BY branch ORDER BY sold DESC, product_name) AS so_far,
        sum(sold) OVER (PARTITION BY branch) AS whole
    FROM lines GROUP BY branch, product_name HAVING sold > 0
)
