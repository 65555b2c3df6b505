-- uses: export_source, lines
-- Two more decimals keep the mean of the middle two exact through both medians.
WITH days AS (
    SELECT branch, date, CAST(sum(total) AS DECIMAL(30,5)) AS sold FROM lines GROUP BY ALL
), centred AS (
    SELECT *, median(sold) OVER (PARTITION BY branch, isodow(date)) AS middle FROM days
), measured AS (
    SELECT *, median(abs(sold - middle)) OVER w AS deviation, count(*) OVER w AS n
    FROM centred WINDOW w AS (PARTITION BY branch, isodow(date))
)
SELECT branch, date, sold::DOUBLE AS sales, middle::DOUBLE AS usual, deviation::DOUBLE AS spread,
    (sold - middle)::DOUBLE / spread AS score
FROM measured
WHERE n >= 8 AND deviation > 0 AND abs(sold - middle) > 5 * deviation
