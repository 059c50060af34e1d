-- Rows checked and failed by each standing check.
SELECT 'missing_dates' AS check_name, count(*) AS n_checked,
    count(*) FILTER (order_date IS NULL OR ship_date IS NULL) AS n_failed
FROM shop_orders
UNION ALL
SELECT 'invalid_ship_dates', count(*), count(*) FILTER (ship_date < order_date) FROM shop_orders
UNION ALL
SELECT 'invalid_items', count(*), count(*) FILTER (quantity <= 0 OR sales < 0) FROM order_items
UNION ALL
SELECT 'orphaned_items', count(*), count(*) - count(shop_orders.order_id)
FROM order_items LEFT JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'sales_outliers', count(*), count(*) FILTER (sales > 10000) FROM order_items
