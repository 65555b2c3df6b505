-- uses: export_source, lines
SELECT row_id, branch, date, salesperson, product_name, p.unit_price::DOUBLE AS unit_price,
    p.list_price::DOUBLE AS list_price,
    ((p.list_price - p.unit_price) * quantity)::DOUBLE AS forgone
FROM (
    FROM lines JOIN product_prices USING (product_name)
    WHERE unit_price > 0 AND valid_from <= date
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY valid_from DESC, price_id DESC) = 1
) AS p
WHERE p.unit_price <> p.list_price
