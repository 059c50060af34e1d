-- Each customer's first order and lifetime counts.
SELECT customer_id, order_id AS first_order_id, order_date AS first_order_date,
    segment, region, country, market,
    count(*) OVER customer AS n_orders,
    count(*) FILTER (returned = 1) OVER customer AS n_returns,
    max(order_date) OVER customer AS last_order
FROM ${clean_orders}
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (customer ORDER BY order_date NULLS LAST, order_id) = 1
