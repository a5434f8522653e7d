coalesce(COLUMNS('^(price|shipping_fees|original_shipping_fees)$'), 0) AS '\1'
