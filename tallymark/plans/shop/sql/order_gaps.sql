UNPIVOT (SELECT count(*) - count(nullif(COLUMNS(*)::VARCHAR, '')) AS "\0" FROM shop_orders)
ON COLUMNS(*) INTO NAME column_name VALUE missing_count
