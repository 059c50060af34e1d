-- The test orders that the locked scorer flags, riskiest first.
SELECT order_id, row_number() OVER queue AS rank_no, score, returned,
    count(*) FILTER (returned = 1) OVER queue AS returns_caught,
    avg(returned) OVER queue AS precision_so_far
FROM score_log JOIN ${locked_scorer} USING (model)
WHERE split = 'test' AND score >= threshold
WINDOW queue AS (ORDER BY score DESC, order_id)
