-- Every distinct request with the text of its fields and its status.
WITH bodies AS (
    SELECT DISTINCT request_id,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS body
    FROM score_requests
),
texts AS (
    SELECT request_id, body IS NULL AS is_malformed,
        unnest(from_json(body, '{
            "customer_id": "VARCHAR", "order_date": "VARCHAR", "market": "VARCHAR",
            "country": "VARCHAR", "region": "VARCHAR", "segment": "VARCHAR",
            "order_priority": "VARCHAR", "order_value": "VARCHAR", "quantity": "VARCHAR",
            "discount": "VARCHAR", "max_discount": "VARCHAR", "number_of_products": "VARCHAR",
            "number_of_categories": "VARCHAR"}'))
    FROM bodies
),
fields AS (
    SELECT request_id, is_malformed, nullif(COLUMNS(* EXCLUDE (request_id, is_malformed)), '')
    FROM texts
)
SELECT *,
    list_contains(
        [regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND try_cast(order_date AS DATE) NOTNULL]
        || [regexp_full_match(x, '[-+.\deE]+') AND isfinite(try_cast(x AS DOUBLE)) IS TRUE
            FOR x IN [order_value, discount, max_discount] IF x NOTNULL]
        || [regexp_full_match(x, '[-+]?\d+') AND try_cast(x AS INT) NOTNULL
            FOR x IN [quantity, number_of_products, number_of_categories] IF x NOTNULL],
        false) AS is_unreadable,
    CASE WHEN is_malformed THEN 'malformed'
        WHEN customer_id || order_date IS NULL THEN 'missing_key'
        WHEN customer_id NOT IN (SELECT customer_id FROM labeled_orders) THEN 'unknown_customer'
        WHEN region || segment || order_priority || order_value || quantity || discount IS NULL
            THEN 'missing_field'
        WHEN is_unreadable THEN 'bad_value'
        ELSE 'accepted' END AS status
FROM fields
