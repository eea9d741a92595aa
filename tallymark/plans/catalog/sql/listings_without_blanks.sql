SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ('', if(typeof(COLUMNS(*)) = 'DOUBLE', 'nan', ''))
    THEN COLUMNS(*) END AS "\0"
FROM product_listings
