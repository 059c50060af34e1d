"""Exact ranking, threshold and probability metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.rates import ratio_or_zero
from returnscope.operators.reshape import alias_columns
from returnscope.operators.running_totals import running_totals

DEFAULT_THRESHOLD = 0.5
CONFUSION_MATRIX_COLUMNS = ("tp", "fp", "fn", "tn")


def class_counts() -> list[Column]:
    """Return aggregate expressions that count positives (``pos``) and negatives (``neg``)."""
    is_positive = F.col("returned") == 1
    return [F.count_if(is_positive).alias("pos"), F.count_if(~is_positive).alias("neg")]


def cumulative_counts_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return class counts per group and distinct score: at the score, above it and in total.

    Tied scores are aggregated before the shuffle, and large groups are ranked across many tasks.
    Already-ranked input is returned unchanged, so metrics and curves can share one stored ranking.
    """
    pos, neg = F.col("pos"), F.col("neg")
    sums = {"pos_above": pos, "neg_above": neg, "scores_above": F.lit(1)}
    totals = {"all_pos": pos, "all_neg": neg, "all_scores": F.lit(1)}
    if set(scored.columns) == {*keys, "score", "pos", "neg", *sums, *totals}:
        return scored
    counts = scored.groupBy(*keys, "score").agg(*class_counts())
    return running_totals(counts, keys, [-F.col("score")], sums=sums, totals=totals)


def confusion_counts(is_predicted_positive: Column) -> list[Column]:
    """Return aggregate expressions for a confusion matrix from ``pos`` and ``neg`` counts."""
    cells = {
        "tp": (is_predicted_positive, "pos"),
        "fp": (is_predicted_positive, "neg"),
        "fn": (~is_predicted_positive, "pos"),
        "tn": (~is_predicted_positive, "neg"),
    }
    return [
        F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in cells.items()
    ]


def classification_metrics() -> list[Column]:
    """Compute accuracy, precision, recall and F1 from a confusion matrix, or 0 where undefined."""
    tp, fp, fn, tn = map(F.col, CONFUSION_MATRIX_COLUMNS)
    return alias_columns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def average_precision() -> Column:
    """Aggregate ranked scores into ``pr_auc``, which is null unless the group has both classes."""
    pos, neg = F.col("pos"), F.col("neg")
    cumulative_tp = F.col("pos_above") + pos
    precision = cumulative_tp / (cumulative_tp + F.col("neg_above") + neg)
    # Decimal sums are order-independent, so identical rankings give exactly the same result.
    precision_sum = F.sum(
        F.when(pos > 0, (pos * precision).cast("decimal(38,18)"))
    ).cast("double")
    return F.when(
        (F.sum(pos) > 0) & (F.sum(neg) > 0), precision_sum / F.sum(pos)
    ).alias("pr_auc")


def evaluate(
    scored: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute classification metrics at ``threshold``, Brier score, ROC-AUC and PR-AUC per group.

    ROC-AUC gives tied pairs half credit. PR-AUC is average precision, a step sum without
    interpolation. Both are null unless the group has both classes.
    """
    score = F.col("score")
    pos = F.col("pos")
    neg = F.col("neg")
    cumulative_tp = F.col("pos_above") + pos
    concordant_pairs = F.sum(neg * (cumulative_tp - pos / 2))
    has_both_classes = (F.sum(pos) > 0) & (F.sum(neg) > 0)
    n_scored = F.sum(pos + neg)
    summary = (
        cumulative_counts_by_score(scored, keys)
        .groupBy(*keys)
        .agg(
            n_scored.alias("n_scored"),
            *confusion_counts(score >= threshold),
            (F.sum(pos * (1 - score) ** 2 + neg * score**2) / n_scored).alias(
                "brier_score"
            ),
            F.when(has_both_classes, concordant_pairs / F.sum(pos) / F.sum(neg)).alias(
                "roc_auc"
            ),
            average_precision(),
        )
    )
    return summary.select(
        *keys,
        "n_scored",
        *CONFUSION_MATRIX_COLUMNS,
        *classification_metrics(),
        "brier_score",
        "roc_auc",
        "pr_auc",
    )
