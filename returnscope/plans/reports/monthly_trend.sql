-- The returned share in each month.
SELECT strftime(order_date, '%Y-%m') AS order_month,
    count(*) AS total_orders, count(*) FILTER (returned = 1) AS returned_orders,
    round(10000 * returned_orders / total_orders) / 100 AS return_pct
FROM ${labeled_shop_orders}
GROUP BY order_month
