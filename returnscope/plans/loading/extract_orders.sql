-- Each order's header from its first sheet line.
SELECT order_id, order_date, ship_date, ship_mode, customer_id, 'US' AS market, region,
    country_region AS country, state, city, postal_code, 'Medium' AS order_priority
FROM order_sheet
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1
