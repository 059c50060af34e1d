-- Orders whose history differs between training and scoring.
SELECT order_id, customer_id, order_date,
    previous_order_count AS training_orders,
    count(*) OVER earlier_days AS serving_orders,
    previous_return_count AS training_returns,
    count(*) FILTER (returned = 1) OVER earlier_days AS serving_returns,
    coalesce(order_date - max(order_date) OVER earlier_days, 9999)::INT AS serving_days
FROM ${model_features}
WHERE order_date IS NOT NULL
WINDOW earlier_days AS (PARTITION BY customer_id ORDER BY order_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY training_orders <> serving_orders
