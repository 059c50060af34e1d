-- The return rate in each discount bucket.
SELECT CASE WHEN discount = 0 THEN '0%' WHEN discount <= 0.2 THEN '0-20%'
        WHEN discount <= 0.4 THEN '20-40%' ELSE '>40%' END AS discount_bucket,
    count(*) AS n_orders, count(*) FILTER (returned = 1) AS n_returns, avg(returned) AS return_rate
FROM ${clean_orders}
GROUP BY ALL
