-- Ids whose sheet lines disagree.
WITH ids AS (
    SELECT 'customer' AS entity, customer_id AS entity_id,
        count(DISTINCT (customer_name, segment)) AS n_versions,
        count(*) AS n_rows, min(row_id) AS first_row_id
    FROM order_sheet GROUP BY customer_id
    UNION ALL
    SELECT 'product', product_id, count(DISTINCT (category, sub_category, product_name)),
        count(*), min(row_id)
    FROM order_sheet GROUP BY product_id
    UNION ALL
    SELECT 'order', order_id,
        count(DISTINCT (order_date, ship_date, ship_mode, customer_id, region, country_region,
            state, city, postal_code)),
        count(*), min(row_id)
    FROM order_sheet GROUP BY order_id
)
SELECT * FROM ids WHERE entity_id IS NOT NULL AND n_versions > 1
