-- The return rate of orders that follow an earlier return, and of the others.
SELECT if(previous_return_count > 0, 'had_previous_return', 'no_previous_return') AS history_group,
    count(*) AS n_orders, count(*) FILTER (returned = 1) AS n_returns,
    avg(returned) AS subsequent_return_rate
FROM ${model_features}
GROUP BY ALL
