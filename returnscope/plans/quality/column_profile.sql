-- Nulls and distinct values in every column of the clean orders.
WITH wide AS (
    SELECT [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM ${clean_orders}
)
SELECT column_name, counts[1] AS n_missing, counts[2] AS n_distinct, counts[2] <= 1 AS is_constant
FROM (UNPIVOT wide ON COLUMNS(*) INTO NAME column_name VALUE counts)
