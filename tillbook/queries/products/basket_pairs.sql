-- uses: export_source, baskets
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_name) AS n FROM baskets)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS together,
    a.n AS count_a, b.n AS count_b, together / a.n AS confidence,
    together * (SELECT count(DISTINCT order_row) FROM baskets) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.order_row = b.order_row AND a.product_name < b.product_name
GROUP BY product_a, product_b, a.n, b.n
HAVING together >= 5
