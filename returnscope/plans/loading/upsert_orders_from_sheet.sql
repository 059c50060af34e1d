-- The stored orders after the sheet is merged in.
WITH incoming AS ${extract_orders},
matched AS (
    SELECT incoming.* REPLACE (stored.market AS market, stored.order_priority AS order_priority)
    FROM incoming JOIN shop_orders AS stored USING (order_id)
)
SELECT *, 'kept' AS action FROM shop_orders ANTI JOIN incoming USING (order_id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM matched INTERSECT FROM shop_orders)
UNION ALL SELECT *, 'updated' FROM (FROM matched EXCEPT FROM shop_orders)
