-- The sorted values of each categorical column.
WITH cells AS (
    UNPIVOT ${clean_orders} ON country, market, region, segment, order_priority
    INTO NAME column_name VALUE column_value
)
SELECT column_name, column_value,
    (row_number() OVER (PARTITION BY column_name ORDER BY column_value))::INT AS value_no,
    count(*) AS n_orders
FROM cells
GROUP BY column_name, column_value
