-- Ids that rows point to and their own table lacks.
WITH dangling AS (
    SELECT 'shop_orders.customer_id' AS relation, customer_id AS missing_key
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'order_items.order_id', order_id FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_items.product_id', product_id
    FROM order_items ANTI JOIN shop_products USING (product_id)
    UNION ALL
    SELECT 'order_returns.order_id', order_id
    FROM order_returns ANTI JOIN shop_orders USING (order_id)
)
SELECT *, count(*) AS n_rows FROM dangling WHERE missing_key IS NOT NULL GROUP BY ALL
