-- Every region, segment and priority, tested against all other orders.
WITH counts AS (
    SELECT section AS dimension, group_label, n_orders AS n1, n_returns AS x1,
        (sum(n_orders) OVER (PARTITION BY section) - n_orders)::BIGINT AS n2,
        (sum(n_returns) OVER (PARTITION BY section) - n_returns)::BIGINT AS x2
    FROM ${eda_report}
    WHERE section IN ('region', 'segment', 'order_priority')
)
SELECT * EXCLUDE (p1, p2) FROM ${proportion_tests}
