-- Moments and exact quartiles of the clean orders' amounts.
WITH cells AS (
    SELECT unnest(['order_value', 'quantity', 'discount', 'max_discount']) AS column_name,
        unnest([order_value, quantity, discount, max_discount]) AS x
    FROM ${clean_orders}
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM cells
GROUP BY ALL
