-- Each product as the first sheet line describes it.
SELECT product_id, category, sub_category, product_name
FROM order_sheet
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id) = 1
