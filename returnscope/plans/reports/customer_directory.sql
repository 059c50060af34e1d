-- The 400 most active customers.
SELECT customer_id, (row_number() OVER (ORDER BY n_orders DESC, customer_id))::INT AS rank_no,
    n_orders, n_returns, last_order, count(*) OVER () AS n_total
FROM ${customer_profiles}
QUALIFY rank_no <= 400
