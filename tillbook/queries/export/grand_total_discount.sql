-- uses: export_source, lines
SELECT coalesce(sum(discount), 0)::DOUBLE AS total_discount,
    coalesce(sum(price_discount), 0)::DOUBLE AS price_discount,
    coalesce(sum(percent_discount), 0)::DOUBLE AS percent_discount,
    coalesce(sum(discount_fixed), 0)::DOUBLE AS fixed_discount
FROM lines
