-- The metrics per model and split of a table `flagged` that the caller defines: scored rows with
-- `is_flagged`. ROC-AUC is the rank-sum statistic, with tied rows sharing their mean rank.
WITH ranked AS (
    SELECT *,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank,
        avg(returned) OVER (PARTITION BY model, split ORDER BY score DESC) AS precision_here
    FROM flagged
    WINDOW upwards AS (PARTITION BY model, split ORDER BY score)
)
SELECT model, split, count(*) AS n_scored,
    count(*) FILTER (is_flagged AND returned = 1) AS tp,
    count(*) FILTER (is_flagged AND returned = 0) AS fp,
    count(*) FILTER (NOT is_flagged AND returned = 1) AS fn,
    count(*) FILTER (NOT is_flagged AND returned = 0) AS tn,
    (tp + tn) / n_scored AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    avg((score - returned) ** 2) AS brier_score,
    (avg(mean_rank) FILTER (returned = 1) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS roc_auc,
    if(fp + tn > 0, avg(precision_here) FILTER (returned = 1), NULL) AS pr_auc
FROM ranked
GROUP BY model, split
