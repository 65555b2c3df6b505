-- uses: export_source, lines
SELECT branch, year_month, shop_name, district, sum(total)::DOUBLE AS sales,
    count(DISTINCT shop_name) OVER (PARTITION BY branch) AS shops_in_branch
FROM lines
LEFT JOIN (
    FROM shop_tills QUALIFY till_id = max(till_id) OVER (PARTITION BY pos_name)
) USING (pos_name)
GROUP BY branch, year_month, shop_name, district
