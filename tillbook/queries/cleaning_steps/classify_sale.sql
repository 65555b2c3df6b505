-- uses: export_source, lines
SELECT row_id, product_category, payment_type, channel, sale_type FROM lines
