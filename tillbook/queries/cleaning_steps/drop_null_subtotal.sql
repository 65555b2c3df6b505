FROM pos_export WHERE subtotal IS NOT NULL
