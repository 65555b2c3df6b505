-- uses: export_source, lines
SELECT branch, year_month,
    CAST(row_number() OVER (
        PARTITION BY branch, year_month ORDER BY sum(total) DESC, product_name) AS INTEGER)
        AS position,
    product_name, sum(total)::DOUBLE AS sales, sum(quantity)::BIGINT AS units
FROM lines GROUP BY branch, year_month, product_name
QUALIFY position <= 10
