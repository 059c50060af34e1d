-- The rows and conflicting ids of the five loaded tables.
WITH sizes AS (
    SELECT 'customers' AS table_name, count(DISTINCT customer_id) AS n_rows FROM order_sheet
    UNION ALL SELECT 'products', count(DISTINCT product_id) FROM order_sheet
    UNION ALL SELECT 'orders', count(DISTINCT order_id) FROM order_sheet
    UNION ALL SELECT 'order_items', count(*) FROM order_sheet
    UNION ALL SELECT 'returns', count(*) FROM return_sheet
)
SELECT table_name, sizes.n_rows, count(entity) AS n_conflicts
FROM sizes LEFT JOIN ${sheet_key_conflicts} ON table_name = entity || 's'
GROUP BY ALL
