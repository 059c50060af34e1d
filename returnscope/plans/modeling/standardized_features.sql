-- The numeric features, standardised by the usable training orders.
WITH numerics AS (
    SELECT order_id, split, order_value, quantity, discount, max_discount, number_of_products,
        number_of_categories, is_weekend, previous_order_count, previous_return_count,
        historical_return_rate, historical_average_order_value, days_since_previous_order,
        is_first_order
    FROM ${split_orders}
    WHERE usable
)
SELECT order_id, split,
    (COLUMNS(* EXCLUDE (order_id, split))
        - avg(COLUMNS(* EXCLUDE (order_id, split))) FILTER (split = 'train') OVER ())
    / coalesce(nullif(
        stddev_pop(COLUMNS(* EXCLUDE (order_id, split))) FILTER (split = 'train') OVER (), 0), 1)
FROM numerics
