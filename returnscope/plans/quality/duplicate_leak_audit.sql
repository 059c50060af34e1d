-- Prior-return groups with and without the copies of orders.
WITH bases AS (
    SELECT 'raw' AS basis, * FROM labeled_orders
    UNION ALL SELECT DISTINCT 'clean', * FROM labeled_orders
),
sequenced AS (
    SELECT basis, returned,
        count(*) FILTER (returned = 1)
            OVER (customer ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_rows,
        count(*) FILTER (returned = 1)
            OVER (customer GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_orders
    FROM bases
    WINDOW customer AS (PARTITION BY basis, customer_id ORDER BY order_date NULLS LAST, order_id)
)
SELECT basis, if(earlier_rows > 0, 'had_previous_return', 'no_previous_return') AS history_group,
    count(*) AS n_rows, sum(returned)::BIGINT AS n_returns, avg(returned) AS return_rate,
    count(*) FILTER (earlier_rows > 0 AND earlier_orders = 0) AS n_leaked
FROM sequenced
GROUP BY ALL
