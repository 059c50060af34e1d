-- Every sheet line under a serial id.
SELECT row_number() OVER (ORDER BY row_id) AS item_id,
    order_id, product_id, sales, quantity, discount, profit, 0::DOUBLE AS shipping_cost
FROM order_sheet
