-- Size, class balance and invalid values of the labelled orders.
SELECT (SELECT count(*) FROM labeled_orders) AS n_rows,
    count(*) AS n_orders,
    (SELECT count(*) FROM labeled_orders) - count(*) AS n_dropped,
    count(DISTINCT customer_id) AS n_customers,
    min(order_date) AS date_min,
    max(order_date) AS date_max,
    count(*) FILTER (returned = 1) AS n_returns,
    count(*) FILTER (returned = 0) AS n_non_returns,
    avg(returned) AS return_rate,
    avg(1 - returned) AS non_return_rate,
    count(*) FILTER (order_value < 0) AS invalid_order_value,
    count(*) FILTER (quantity <= 0) AS invalid_quantity,
    count(*) FILTER (discount < 0 OR discount > 1) AS invalid_discount,
    (SELECT max(n_missing) FROM ${column_profile}) AS max_missing,
    count(*) FILTER (country = 'India') > 0 AS has_india
FROM ${clean_orders}
