-- uses: export_source, lines
SELECT row_id, COLUMNS(['loyalty', 'price_discount', 'refunds'])::DOUBLE FROM lines
