-- The scorer with the best validation PR-AUC, and its best threshold.
SELECT model, threshold
FROM ${scorer_comparison} JOIN ${threshold_sweep} USING (model)
WHERE split = 'validation' AND pr_auc IS NOT NULL AND is_best
ORDER BY round(pr_auc, 12) DESC, model
LIMIT 1
