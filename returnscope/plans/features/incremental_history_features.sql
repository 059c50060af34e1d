-- Building history in increments gives the same as building it at once.
SELECT order_id, customer_id, year(order_date)::INT AS order_year,
    previous_order_count, previous_return_count, historical_return_rate,
    historical_average_order_value, days_since_previous_order, is_first_order
FROM ${model_features}
