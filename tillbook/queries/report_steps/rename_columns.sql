-- uses: export_source, totals
SELECT date AS Date, branch AS Branch, salesperson AS Salesperson, payment_type AS PaymentType,
    sale_type AS SaleType, total::DOUBLE AS Total, loyalty::DOUBLE AS Loyalty,
    discount::DOUBLE AS Discount, refunds::DOUBLE AS Refunds
FROM totals
