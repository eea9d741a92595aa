SELECT segment, COLUMNS(* EXCLUDE segment)::DECIMAL(20, 2)
FROM (
    SELECT
        segment,
        if(region IN ('West', 'East', 'Central', 'South'), lower(region), 'other_regions')
            AS heading,
        sales
    FROM $unique_key_dimensions JOIN $order_lines USING (customer_id)
) PIVOT (sum(sales) FOR heading IN ('west', 'east', 'central', 'south', 'other_regions'))
