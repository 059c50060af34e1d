-- The model features, with the workbook standing in for the database and the labelled orders.
WITH shop_customers AS ${extract_customers},
shop_products AS ${extract_products},
shop_orders AS ${extract_orders},
order_items AS ${extract_order_items},
order_returns AS (FROM return_sheet),
labeled_orders AS (
    SELECT * REPLACE (
        number_of_products::INT AS number_of_products,
        number_of_categories::INT AS number_of_categories)
    FROM ${order_placement_extract}
)
SELECT * FROM ${model_features}
