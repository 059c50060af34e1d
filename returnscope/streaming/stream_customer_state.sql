-- Every customer's history once all labelled orders have arrived.
SELECT customer_id, count(*) AS n_orders, count(*) FILTER (returned = 1) AS n_returns,
    n_returns / n_orders AS return_rate,
    (n_returns + 1) / (n_orders + 7) AS smoothed_return_rate,
    coalesce(avg(order_value), 0) AS avg_order_value,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM ${clean_orders}
GROUP BY customer_id
