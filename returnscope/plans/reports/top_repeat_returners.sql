-- The 15 repeat customers with the highest return rate.
SELECT customer_id,
    (row_number() OVER (ORDER BY avg(returned) DESC, count(*) DESC, customer_id))::INT AS rank_no,
    count(*) AS n_orders, count(*) FILTER (returned = 1) AS n_returns,
    n_returns / n_orders AS customer_return_rate, avg(order_value) AS avg_order_value
FROM ${clean_orders}
GROUP BY customer_id
HAVING n_orders >= 3
QUALIFY rank_no <= 15
