-- The model features with each order's split, and whether a model can use it.
SELECT *,
    CASE WHEN year(order_date) <= 2019 THEN 'train' WHEN year(order_date) = 2020 THEN 'validation'
        WHEN year(order_date) > 2020 THEN 'test' ELSE 'undated' END AS split,
    order_date NOTNULL AND order_value + quantity + discount + max_discount NOTNULL AS usable
FROM ${model_features}
