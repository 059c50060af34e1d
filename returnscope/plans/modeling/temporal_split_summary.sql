-- Each split's size and class balance, and the class weights of train.
WITH splits AS (
    SELECT split, count(*) AS n_orders, count(*) FILTER (returned = 1) AS n_returns,
        avg(returned) AS return_rate, min(order_date) AS first_date, max(order_date) AS last_date,
        count(*) FILTER (usable) AS n_usable,
        if(split = 'train', count(*) FILTER (usable AND returned = 1), NULL) AS r,
        if(split = 'train', count(*) FILTER (usable AND returned = 0), NULL) AS k
    FROM ${split_orders}
    GROUP BY split
)
SELECT * EXCLUDE (r, k),
    (r + k) / nullif(2 * r, 0) AS weight_returned,
    (r + k) / nullif(2 * k, 0) AS weight_kept,
    r / nullif(r + k, 0) AS prior,
    if(r = 0, 1, k / r) AS positive_scale
FROM splits
