-- The ten frequent customers with the highest returned share.
WITH frequent AS (
    SELECT customer_id, customer_name,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT order_id) FILTER (returned = 1) AS returned_orders,
        round(10000 * returned_orders / total_orders) / 100 AS return_pct,
        sum(sales)::DOUBLE AS total_sales,
        sum(greatest(n_return_rows, 1))::BIGINT AS naive_orders,
        sum(sales * greatest(n_return_rows, 1))::DOUBLE AS naive_sales
    FROM ${labeled_shop_orders}
        JOIN shop_customers USING (customer_id)
        JOIN order_items USING (order_id)
    GROUP BY customer_id, customer_name
    HAVING total_orders > 5
)
SELECT customer_id, (row_number() OVER (ORDER BY return_pct DESC, customer_id))::INT AS rank_no,
    * EXCLUDE (customer_id)
FROM frequent
QUALIFY rank_no <= 10
