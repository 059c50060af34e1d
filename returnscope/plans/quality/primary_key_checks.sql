-- Null and repeated keys in each table of the database.
WITH ids AS (
    SELECT 'shop_customers' AS table_name, 'customer_id' AS key_column, customer_id AS id
    FROM shop_customers
    UNION ALL SELECT 'shop_products', 'product_id', product_id FROM shop_products
    UNION ALL SELECT 'shop_orders', 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'item_id', item_id::VARCHAR FROM order_items
    UNION ALL SELECT 'order_returns', 'return_id', return_id::VARCHAR FROM order_returns
)
SELECT table_name, key_column, count(*) AS n_rows, count(*) - count(id) AS n_null_keys,
    count(DISTINCT id) FILTER (copies > 1) AS n_repeated_keys
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS copies FROM ids)
GROUP BY ALL
