-- Mean days until shipping for returned and other orders.
SELECT if(returned = 1, 'Returned', 'Not Returned') AS status, count(*) AS n_orders,
    count(ship_date - order_date) AS n_timed, avg(ship_date - order_date) AS avg_processing_days
FROM ${labeled_shop_orders}
GROUP BY ALL
