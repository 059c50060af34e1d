-- Each accepted request's fields, and its customer's history strictly before its date.
WITH accepted AS (
    SELECT request_id, customer_id, order_date::DATE AS order_date, region, segment,
        order_value::DOUBLE AS order_value, quantity::INT AS quantity, discount::DOUBLE AS discount,
        coalesce(max_discount, discount)::DOUBLE AS max_discount,
        coalesce(number_of_products::INT, 1) AS number_of_products,
        coalesce(number_of_categories::INT, 1) AS number_of_categories
    FROM ${checked_requests}
    WHERE status = 'accepted'
),
history_lookups AS (SELECT request_id AS lookup_id, customer_id, order_date AS as_of FROM accepted)
SELECT accepted.*,
    month(order_date)::INT AS order_month,
    (isodow(order_date) - 1)::INT AS order_day_of_week,
    if(isodow(order_date) >= 6, 1, 0) AS is_weekend,
    history.* EXCLUDE (lookup_id, status)
FROM accepted JOIN ${asof_customer_history} AS history ON lookup_id = request_id
