-- The indicators that each usable order sets, numbered by the values seen in training.
WITH cells AS (
    SELECT order_id, split, unnest([1, 2, 3, 4]) AS feature,
        unnest([region, segment, printf('%02d', order_month), order_day_of_week::VARCHAR]) AS text
    FROM ${split_orders}
    WHERE usable
),
listed AS (
    SELECT *, (row_number() OVER (ORDER BY feature, text NULLS LAST) - 1)::INT AS number,
        row_number() OVER (PARTITION BY feature ORDER BY text NULLS LAST) = 1 AS is_first
    FROM (SELECT DISTINCT feature, text FROM cells WHERE split = 'train')
)
SELECT order_id, split, (SELECT count(*) FROM listed)::INT AS width,
    list_sort(list_distinct(list(number))) AS active,
    list_sort(list_distinct(list(if(is_first, NULL, number - listed.feature)))) AS active_drop_first
FROM cells
    LEFT JOIN listed
        ON listed.feature = cells.feature AND listed.text IS NOT DISTINCT FROM cells.text
GROUP BY order_id, split
