-- Return rates for every group of every section.
WITH labels AS (
    SELECT returned, 'all' AS overall, segment, region, order_priority,
        year(order_date)::VARCHAR AS year,
        CASE WHEN discount BETWEEN -0.01 AND 0 THEN '0%'
            WHEN discount BETWEEN 0 AND 0.2 THEN '0–20%'
            WHEN discount BETWEEN 0.2 AND 0.4 THEN '20–40%'
            WHEN discount BETWEEN 0.4 AND 1 THEN '>40%' END AS discount,
        CASE WHEN order_value BETWEEN -0.01 AND 50 THEN '≤$50'
            WHEN order_value BETWEEN 50 AND 150 THEN '$50–150'
            WHEN order_value BETWEEN 150 AND 400 THEN '$150–400'
            WHEN order_value > 400 THEN '>$400' END AS order_value,
        if(previous_return_count > 0, 'Had previous return(s)', 'No previous return')
            AS prior_returns
    FROM ${model_features}
)
SELECT section, group_label,
    count(*) AS n_orders, count(*) FILTER (returned = 1) AS n_returns, avg(returned) AS return_rate
FROM labels UNPIVOT INCLUDE NULLS (group_label FOR section IN (COLUMNS(* EXCLUDE (returned))))
GROUP BY ALL
