-- uses: export_source, lines
WITH RECURSIVE subtree(top, member) AS (
    SELECT category_id, category_id FROM product_categories
    UNION
    SELECT top, category_id FROM subtree JOIN product_categories ON parent_id = member
), own AS (
    SELECT member, sum(total) AS sold
    FROM lines
    JOIN (SELECT category_name, min(category_id) AS member FROM product_categories GROUP BY ALL)
        ON category_name = regexp_replace(product_category, '(?s)^.* / ', '')
    GROUP BY member
)
SELECT category_id, category_name,
    coalesce(sum(sold) FILTER (member = top), 0)::DOUBLE AS own_sales,
    count(*) AS subtree_size, coalesce(sum(sold), 0)::DOUBLE AS subtree_sales
FROM product_categories JOIN subtree ON top = category_id LEFT JOIN own USING (member)
GROUP BY category_id, category_name
