-- Clean orders with calendar fields and their customer's earlier orders.
SELECT *,
    month(order_date)::INT AS order_month,
    (isodow(order_date) - 1)::INT AS order_day_of_week,
    if(isodow(order_date) >= 6, 1, 0) AS is_weekend,
    count(*) OVER earlier AS previous_order_count,
    count(*) FILTER (returned = 1) OVER earlier AS previous_return_count,
    coalesce(avg(returned) OVER earlier, 0) AS historical_return_rate,
    coalesce(avg(order_value) OVER earlier, 0) AS historical_average_order_value,
    coalesce(order_date - last(order_date) OVER earlier, 9999)::INT AS days_since_previous_order,
    (count(*) OVER earlier = 0)::INT AS is_first_order
FROM ${clean_orders}
WINDOW earlier AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
