-- Return shares by distinct order, and by row of a plain join to the returns.
WITH joined AS (
    SELECT order_id, return_id,
        unnest(['overall', 'market', 'month']) AS section,
        unnest(['all', shop_orders.market, strftime(order_date, '%Y-%m')]) AS group_label
    FROM shop_orders LEFT JOIN order_returns USING (order_id)
)
SELECT section, group_label,
    count(DISTINCT order_id) AS n_orders,
    count(DISTINCT order_id) FILTER (return_id IS NOT NULL) AS n_returns,
    100 * n_returns / n_orders AS return_pct,
    count(*) AS naive_orders,
    count(return_id) AS naive_returns,
    100 * naive_returns / naive_orders AS naive_pct
FROM joined
GROUP BY section, group_label
