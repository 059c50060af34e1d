-- The first 200 customers that have orders.
SELECT customer_id, (row_number() OVER (ORDER BY customer_id))::INT AS rank_no
FROM shop_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY rank_no <= 200
