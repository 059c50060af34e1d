-- Every order's label once all orders and returns have arrived.
SELECT order_id, customer_id, order_date, n_return_rows, returned FROM ${labeled_shop_orders}
