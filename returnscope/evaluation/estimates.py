"""Approximate ranking metrics with guaranteed error bounds, using a histogram to avoid a sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnscope.evaluation.metrics import class_counts, evaluate
from returnscope.functions.odds import logit
from returnscope.runtime.scratch import materialize

ROC_AUC_TOLERANCE = 0.002
PR_AUC_TOLERANCE = 0.01

# About 10,600 bins, equally spaced in log-odds for finer resolution of scores near 0 and 1.
BINS_PER_LOG_ODDS = 256
SCORE_MARGIN = 1e-9


def estimate_auc_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's row count, with ROC-AUC and PR-AUC estimated within the tolerances above.

    Error bounds are derived from the histogram. A group falls back to exact ranking if its scores
    are concentrated in too few bins for the bounds to meet the tolerances.
    """
    estimates = materialize(estimate_auc_with_error_bounds(scored, keys))
    exceeds_tolerance = (F.col("roc_error") > ROC_AUC_TOLERANCE) | (
        F.col("pr_error") > PR_AUC_TOLERANCE
    )
    columns = [*keys, "n_scored", "n_returns", "roc_auc", "pr_auc"]
    within_tolerance = estimates.filter(~exceeds_tolerance).select(*columns)
    fallback_groups = estimates.filter(exceeds_tolerance)
    if fallback_groups.isEmpty():
        return within_tolerance
    exact_metrics = evaluate(
        scored.join(fallback_groups, list(keys), "left_semi"), keys
    )
    return within_tolerance.unionByName(
        exact_metrics.withColumn("n_returns", F.expr("tp + fn")).select(*columns)
    )


def estimate_auc_with_error_bounds(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC and PR-AUC with absolute error bounds ``roc_error`` and ``pr_error``.

    Only the ordering within a bin is unknown. Each estimate is the midpoint of its best and worst
    cases; a bin with a single distinct score is a tie and adds no error.
    """
    score_bin = F.floor(logit(F.col("score"), SCORE_MARGIN) * BINS_PER_LOG_ODDS).alias(
        "bin_no"
    )
    bins = scored.groupBy(*keys, score_bin).agg(
        *class_counts(), (F.min("score") < F.max("score")).alias("is_mixed")
    )
    pos = F.col("pos")
    neg = F.col("neg")
    is_mixed = F.col("is_mixed")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("bin_no"))
    bins = bins.withColumns(
        {"tp": F.sum(pos).over(desc_window), "fp": F.sum(neg).over(desc_window)}
    )

    tp, fp = F.col("tp"), F.col("fp")
    min_tp = F.when(is_mixed, tp - pos + 1).otherwise(tp)
    min_fp = F.when(is_mixed, fp - neg).otherwise(fp)
    sums = bins.groupBy(*keys).agg(
        F.sum(pos).alias("n_returns"),
        F.sum(neg).alias("n_others"),
        F.sum(neg * (tp - pos / 2)).alias("won_pairs"),
        F.sum(F.when(is_mixed, pos / 2 * neg)).alias("open_pairs"),
        F.sum(pos * F.try_divide(min_tp, min_tp + fp)).alias("worst"),
        F.sum(pos * F.try_divide(tp, tp + min_fp)).alias("best"),
    )
    n_pos = F.col("n_returns")
    n_neg = F.col("n_others")
    n_pairs = n_pos.cast("double") * n_neg
    pr_denominator = F.when(n_neg > 0, 2 * n_pos)
    max_precision_sum = F.col("best")
    min_precision_sum = F.col("worst")
    return sums.select(
        *keys,
        (n_pos + n_neg).alias("n_scored"),
        "n_returns",
        F.try_divide("won_pairs", n_pairs).alias("roc_auc"),
        F.try_divide(max_precision_sum + min_precision_sum, pr_denominator).alias(
            "pr_auc"
        ),
        F.zeroifnull(F.try_divide("open_pairs", n_pairs)).alias("roc_error"),
        F.zeroifnull(
            F.try_divide(max_precision_sum - min_precision_sum, pr_denominator)
        ).alias("pr_error"),
    )
