-- The returned share in each market and overall.
SELECT market, count(*) AS total_orders, count(*) FILTER (returned = 1) AS returned_orders,
    round(10000 * returned_orders / total_orders) / 100 AS return_pct,
    100 * sum(returned_orders) OVER () / sum(total_orders) OVER () AS overall_pct
FROM ${labeled_shop_orders}
GROUP BY market
