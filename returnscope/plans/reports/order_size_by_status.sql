-- The mean size of returned and of other orders.
SELECT if(returned = 1, 'Returned', 'Not returned') AS return_status, count(*) AS n_orders,
    avg(order_value) AS avg_order_value, avg(discount) AS avg_discount,
    avg(quantity) AS avg_quantity
FROM ${clean_orders}
GROUP BY ALL
