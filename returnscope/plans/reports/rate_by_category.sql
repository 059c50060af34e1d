-- The returned share of the orders that have a line in each category.
SELECT category,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (returned = 1) AS returned_orders,
    round(10000 * returned_orders / total_orders) / 100 AS return_pct
FROM ${labeled_shop_orders} JOIN order_items USING (order_id) JOIN shop_products USING (product_id)
GROUP BY category
