-- Each order's history among the customer's orders that are at least 30 days older.
SELECT o.order_id,
    count(older.order_id) AS matured_order_count,
    count(*) FILTER (older.returned = 1) AS matured_return_count,
    coalesce(avg(older.returned), 0) AS matured_return_rate
FROM ${clean_orders} AS o
    LEFT JOIN ${clean_orders} AS older
        ON older.customer_id = o.customer_id AND o.order_date - older.order_date >= 30
GROUP BY ALL
