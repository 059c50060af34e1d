-- Orders whose label or earlier returns change when the return sheet is merged in.
WITH labels AS (
    SELECT order_id, customer_id, order_date, returned AS returned_before,
        (returned = 1 OR EXISTS (FROM return_sheet AS late WHERE late.order_id = o.order_id))::INT
            AS returned_after
    FROM ${labeled_shop_orders} AS o
)
SELECT order_id, customer_id, returned_before, returned_after,
    count(*) FILTER (returned_before = 1 AND customer_id IS NOT NULL) OVER earlier
        AS previous_returns_before,
    count(*) FILTER (returned_after = 1 AND customer_id IS NOT NULL) OVER earlier
        AS previous_returns_after
FROM labels
WINDOW earlier AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY returned_before <> returned_after OR previous_returns_before <> previous_returns_after
