-- The class balance of each split of the flattened orders.
SELECT CASE WHEN year(order_date) <= 2019 THEN 'train'
        WHEN year(order_date) = 2020 THEN 'validation'
        WHEN year(order_date) = 2021 THEN 'test' ELSE 'unused' END AS split,
    count(*) FILTER (returned = 0) AS n_kept,
    count(*) FILTER (returned = 1) AS n_returned,
    100 * avg(returned) AS return_pct
FROM ${order_placement_extract}
GROUP BY ALL
