-- The labelled orders without their copies, under the clean column names.
SELECT DISTINCT * RENAME (
    total_sales AS order_value, total_quantity AS quantity, average_discount AS discount)
FROM labeled_orders
