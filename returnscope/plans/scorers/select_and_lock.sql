-- The locked scorer's metrics at its threshold.
WITH locked AS ${locked_scorer},
flagged AS (
    SELECT *, score >= threshold AS is_flagged
    FROM score_log JOIN locked USING (model)
    WHERE score IS NOT NULL AND split IN ('validation', 'test')
)
SELECT split, model, threshold, * EXCLUDE (split, model, threshold)
FROM ${score_metrics} JOIN locked USING (model)
