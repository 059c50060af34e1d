-- The usable training orders in time order, with the fold that tests each.
WITH numbered AS (
    SELECT order_id, order_date, row_number() OVER (ORDER BY order_date, order_id) AS row_no,
        count(*) OVER () AS n, n // 4 AS t
    FROM ${split_orders}
    WHERE usable AND split = 'train'
)
SELECT order_id, order_date, row_no,
    CASE WHEN row_no > n - t THEN 3 WHEN row_no > n - 2 * t THEN 2 WHEN row_no > n - 3 * t THEN 1
        ELSE 0 END AS test_fold
FROM numbered
