-- Flattened orders with calendar fields and smoothed customer and market rates.
SELECT *,
    month(order_date)::INT AS order_month,
    (isodow(order_date) - 1)::INT AS order_day_of_week,
    if(isodow(order_date) >= 6, 1, 0) AS is_weekend,
    coalesce(order_date - last(order_date) OVER customer, 9999)::INT AS days_since_previous_order,
    count(*) OVER customer AS historical_orders,
    count(*) FILTER (returned = 1) OVER customer AS historical_returns,
    (historical_returns + 1) / (historical_orders + 7) AS customer_historical_return_rate,
    if(market IS NULL, NULL, count(*) OVER same_market) AS market_historical_orders,
    if(market IS NULL, NULL, count(*) FILTER (returned = 1) OVER same_market)
        AS market_historical_returns,
    (market_historical_returns + 1) / (market_historical_orders + 7)
        AS market_historical_return_rate
FROM ${order_placement_extract}
WINDOW
    customer AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    same_market AS (PARTITION BY market ORDER BY order_date NULLS LAST, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
