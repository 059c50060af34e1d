-- One labelled row per database order that has a known customer and a known product.
SELECT order_id, customer_id, order_date, market, region, country, segment, order_priority,
    sum(sales)::DOUBLE AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    avg(discount) AS average_discount,
    max(discount)::DOUBLE AS max_discount,
    count(*) AS number_of_products,
    count(DISTINCT category) AS number_of_categories,
    returned
FROM ${labeled_shop_orders}
    JOIN shop_customers USING (customer_id)
    JOIN order_items USING (order_id)
    JOIN shop_products USING (product_id)
GROUP BY ALL
