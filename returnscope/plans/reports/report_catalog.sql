-- The rows of all eight reports of the catalogue.
WITH counts AS (
    SELECT 'overall' AS report, 'all' AS label, count(*) AS n_orders,
        count(*) FILTER (returned = 1) AS n_returns
    FROM ${clean_orders}
    UNION ALL
    SELECT 'by_segment', segment, count(*), count(*) FILTER (returned = 1)
    FROM ${clean_orders} GROUP BY ALL
    UNION ALL
    SELECT 'by_region', region, count(*), count(*) FILTER (returned = 1)
    FROM ${clean_orders} GROUP BY ALL
    UNION ALL
    SELECT 'order_size_by_status', return_status, n_orders,
        if(return_status = 'Returned', n_orders, 0)
    FROM ${order_size_by_status}
    UNION ALL
    SELECT 'top_repeat_returners', customer_id, n_orders, n_returns FROM ${top_repeat_returners}
    UNION ALL
    SELECT 'discount_buckets', discount_bucket, n_orders, n_returns FROM ${discount_buckets}
    UNION ALL
    SELECT 'above_average_customers', customer_id, n_orders, n_returns
    FROM ${above_average_customers}
    UNION ALL
    SELECT 'prior_return_groups', history_group, n_orders, n_returns FROM ${prior_return_groups}
)
SELECT report,
    (row_number() OVER (PARTITION BY report ORDER BY
        if(report IN ('order_size_by_status', 'prior_return_groups'), 0, n_returns / n_orders) DESC,
        if(report = 'top_repeat_returners', n_orders, 0) DESC,
        label NULLS LAST))::INT AS row_no,
    label, n_orders, n_returns, n_returns / nullif(n_orders, 0) AS return_rate
FROM counts
