-- The ten established customers furthest above the overall return rate.
WITH customers AS (
    SELECT customer_id, count(*) AS n_orders, count(*) FILTER (returned = 1) AS n_returns,
        n_returns / n_orders AS customer_return_rate,
        sum(n_returns) OVER () / sum(n_orders) OVER () AS overall_return_rate
    FROM ${clean_orders}
    GROUP BY customer_id
)
SELECT customer_id,
    (row_number() OVER (ORDER BY customer_return_rate DESC, customer_id))::INT AS rank_no,
    * EXCLUDE (customer_id)
FROM customers
WHERE n_orders >= 5 AND customer_return_rate > overall_return_rate
QUALIFY rank_no <= 10
