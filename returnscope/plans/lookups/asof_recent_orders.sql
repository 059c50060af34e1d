-- The ten latest database orders before each lookup, with their contents.
WITH recent AS (
    SELECT lookup_id, order_id, order_date, returned,
        row_number() OVER (PARTITION BY lookup_id ORDER BY order_date DESC, order_id DESC) AS place
    FROM history_lookups JOIN ${labeled_shop_orders} USING (customer_id)
    WHERE order_date < as_of
    QUALIFY place <= 10
)
SELECT lookup_id, place::INT AS rank_no, order_id, order_date,
    sum(sales)::DOUBLE AS sales, sum(quantity)::BIGINT AS quantity, avg(discount) AS discount,
    list_sort(list_distinct(list(category))) AS categories,
    if(max(returned) = 1, 'Yes', 'No') AS returned
FROM recent LEFT JOIN order_items USING (order_id) LEFT JOIN shop_products USING (product_id)
GROUP BY ALL
