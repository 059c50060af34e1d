-- Each lookup's customer history strictly before its date.
WITH lookups AS (
    SELECT *, CASE
        WHEN coalesce(customer_id, '') = '' OR as_of IS NULL THEN 'missing_key'
        WHEN customer_id IN (SELECT customer_id FROM labeled_orders) THEN 'ok'
        ELSE 'unknown_customer' END AS status
    FROM history_lookups
),
answers AS (
    SELECT lookup_id,
        count(order_id) AS previous_order_count,
        count(*) FILTER (returned = 1) AS previous_return_count,
        coalesce(avg(returned), 0) AS historical_return_rate,
        coalesce(avg(order_value), 0) AS historical_average_order_value,
        coalesce(min(as_of - order_date), 9999)::INT AS days_since_previous_order,
        (count(order_id) = 0)::INT AS is_first_order
    FROM lookups LEFT JOIN ${clean_orders} AS o
        ON o.customer_id = lookups.customer_id AND order_date < as_of
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT lookup_id, status, answers.* EXCLUDE (lookup_id)
FROM lookups LEFT JOIN answers USING (lookup_id)
