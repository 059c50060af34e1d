-- Lines with a suspiciously large amount.
SELECT item_id, order_id, sales FROM order_items WHERE sales > 10000
