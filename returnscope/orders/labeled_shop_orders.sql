-- Every order header with its number of return rows and its label.
SELECT *,
    (SELECT count(*) FROM order_returns AS r WHERE r.order_id = o.order_id) AS n_return_rows,
    (EXISTS (FROM order_returns AS r WHERE r.order_id = o.order_id))::INT AS returned
FROM shop_orders AS o
