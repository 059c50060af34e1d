-- All earlier orders of the customer, for the lookups that ask for them.
SELECT lookup_id,
    row_number() OVER (PARTITION BY lookup_id ORDER BY order_date, order_id) AS row_no,
    order_id, order_date, region, segment, order_value, quantity, discount,
    if(returned = 1, 'Yes', 'No') AS returned
FROM history_lookups JOIN ${clean_orders} USING (customer_id)
WHERE with_rows AND customer_id <> '' AND order_date < as_of
