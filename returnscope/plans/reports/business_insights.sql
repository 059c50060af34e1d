-- The groups with the highest and the lowest return rate.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY section ORDER BY return_rate DESC,
        if(section = 'region', 0, list_position(
            ['0%', '0–20%', '20–40%', '>40%', '≤$50', '$50–150', '$150–400', '>$400'],
            group_label)) NULLS LAST,
        group_label NULLS LAST) AS place
    FROM ${eda_report}
    WHERE section IN ('region', 'discount', 'order_value')
)
SELECT section,
    first(group_label ORDER BY place) AS high_group,
    first(return_rate ORDER BY place) AS high_rate,
    first(n_orders ORDER BY place) AS high_orders,
    last(group_label ORDER BY place) AS low_group,
    last(return_rate ORDER BY place) AS low_rate,
    last(n_orders ORDER BY place) AS low_orders
FROM ranked
GROUP BY ALL
