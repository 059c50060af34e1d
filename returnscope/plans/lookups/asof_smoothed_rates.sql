-- Smoothed customer and market rates strictly before each lookup's date.
WITH headers AS (
    SELECT *, (SELECT sum(sales) FROM order_items AS i WHERE i.order_id = o.order_id) AS sales
    FROM ${labeled_shop_orders} AS o
),
by_customer AS (
    SELECT lookup_id,
        count(order_id) AS historical_orders,
        count(*) FILTER (returned = 1) AS historical_returns,
        (historical_returns + 1) / (historical_orders + 7) AS customer_rate,
        coalesce(sum(sales)::DOUBLE / historical_orders, 0) AS avg_order_value,
        coalesce(min(as_of - order_date), 9999)::INT AS days_since_previous_order
    FROM history_lookups AS l
        LEFT JOIN headers ON headers.customer_id = l.customer_id AND order_date < as_of
    GROUP BY lookup_id
),
market_days AS (
    SELECT market, order_date, count(*) AS n_orders, sum(returned) AS n_returns
    FROM headers GROUP BY ALL
),
by_market AS (
    SELECT lookup_id,
        coalesce(sum(n_orders), 0)::BIGINT AS market_orders,
        coalesce(sum(n_returns), 0)::BIGINT AS market_returns,
        (market_returns + 50) / (market_orders + 300) AS market_rate,
        (market_returns + 1) / (market_orders + 7) AS market_rate_training
    FROM history_lookups AS l
        LEFT JOIN market_days ON market_days.market = l.market AND order_date < as_of
    GROUP BY lookup_id
)
SELECT * FROM by_customer JOIN by_market USING (lookup_id)
