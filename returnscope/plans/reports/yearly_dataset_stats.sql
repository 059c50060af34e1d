-- Key figures of the database for each year and overall.
SELECT coalesce(order_year, 'all') AS period,
    count(*) AS n_orders, count(*) FILTER (returned = 1) AS n_returns, avg(returned) AS return_rate,
    count(DISTINCT customer_id) AS n_customers,
    min(order_date) AS first_date, max(order_date) AS last_date
FROM (
    SELECT *, coalesce(strftime(order_date, '%Y'), 'undated') AS order_year
    FROM ${labeled_shop_orders})
GROUP BY ROLLUP (order_year)
