-- Each customer as the first sheet line describes them.
SELECT customer_id, customer_name, segment
FROM order_sheet
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1
