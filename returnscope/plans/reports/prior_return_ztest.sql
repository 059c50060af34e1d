-- Orders that follow an earlier return, tested against all others.
WITH counts AS (
    SELECT count(*) FILTER (previous_return_count > 0) AS n1,
        count(*) FILTER (previous_return_count > 0 AND returned = 1) AS x1,
        count(*) FILTER (previous_return_count = 0) AS n2,
        count(*) FILTER (previous_return_count = 0 AND returned = 1) AS x2
    FROM ${model_features}
)
SELECT * FROM ${proportion_tests}
