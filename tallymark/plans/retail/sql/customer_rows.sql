SELECT DISTINCT customer_id, customer_name, segment, city, state, region, country FROM store_lines
