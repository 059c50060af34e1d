-- Stated and observed return rates in ten score bins.
SELECT model, split,
    len(list_filter(range(1, 10), lambda k: k * 0.1::DOUBLE < score))::INT AS bin_no,
    count(*) AS n_scored, count(*) FILTER (returned = 1) AS n_returns,
    avg(score) AS mean_score, avg(returned) AS observed_rate
FROM score_log
WHERE score IS NOT NULL
GROUP BY ALL
