"""Compare, select and recalibrate the scorers in the score log. Null scores are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.evaluation import curves
from returnscope.evaluation.estimates import estimate_auc_metrics
from returnscope.evaluation.metrics import DEFAULT_THRESHOLD, evaluate
from returnscope.evaluation.recalibration import (
    calibrated_probability,
    fit_calibration_params,
)
from returnscope.evaluation.selection import (
    best_model,
    best_threshold,
    sweep_thresholds,
)
from returnscope.jobs import job
from returnscope.models.periods import TEST, VALIDATION, filter_splits
from returnscope.operators.running_totals import running_totals
from returnscope.runtime.warehouse import Warehouse
from returnscope.sources.tables import read_table

GROUP_KEYS = ("model", "split")


@job
def scorer_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare the scorers on each split by exact ranking metrics, Brier score and confusion counts.

    Publishes the CSV ``scorer_comparison``.
    """
    comparison_df = evaluate(_read_scores(spark, data_dir), GROUP_KEYS, threshold)
    return Warehouse(spark, output_dir).write_csv("scorer_comparison", comparison_df)


@job
def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC within 0.002 and PR-AUC within 0.01 without ranking every score."""
    return estimate_auc_metrics(_read_scores(spark, data_dir), GROUP_KEYS)


@job
def threshold_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every scorer at 19 thresholds on validation, and flag the best threshold by F1.

    Publishes the CSV ``threshold_sweep``.
    """
    sweep_df = sweep_thresholds(
        filter_splits(_read_scores(spark, data_dir), VALIDATION), ["model"]
    )
    return Warehouse(spark, output_dir).write_csv("threshold_sweep", sweep_df)


@job
def select_and_lock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the best scorer on validation, lock its threshold, and then evaluate it on test.

    Publishes the JSON document ``scorer_selection``, then the JSON report ``scorer_metrics``.
    """
    warehouse = Warehouse(spark, output_dir)
    selected_df, threshold = _select_best_scorer(
        _read_scores(spark, data_dir), warehouse
    )
    metrics_df = evaluate(
        filter_splits(selected_df, VALIDATION, TEST), GROUP_KEYS, threshold
    )
    metric_cols = metrics_df.drop(*GROUP_KEYS).columns
    report_df = metrics_df.select(
        "split", "model", F.lit(threshold).alias("threshold"), *metric_cols
    )
    return warehouse.write_json("scorer_metrics", report_df)


@job
def review_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the test orders flagged by the best scorer, with cumulative returns and precision.

    Publishes the JSON document ``scorer_selection`` and the table ``review_queue``.
    """
    warehouse = Warehouse(spark, output_dir)
    selected_df, threshold = _select_best_scorer(
        _read_scores(spark, data_dir), warehouse
    )
    running_totals_df = running_totals(
        filter_splits(selected_df, TEST).filter(F.col("score") >= threshold),
        [],
        [-F.col("score"), F.col("order_id")],
        sums={"orders_ahead": F.lit(1), "returns_ahead": F.col("returned")},
    )
    rank_no = F.col("orders_ahead") + 1
    true_positives = F.col("returns_ahead") + F.col("returned")
    queue_df = running_totals_df.select(
        "order_id",
        rank_no.alias("rank_no"),
        "score",
        "returned",
        true_positives.alias("returns_caught"),
        (true_positives / rank_no).alias("precision_so_far"),
    )
    return warehouse.write("review_queue", queue_df)


@job
def roc_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and publish the full ROC curve of every scorer on each split."""
    points_df = curves.roc_points(_read_scores(spark, data_dir), GROUP_KEYS)
    return Warehouse(spark, output_dir).write("roc_curve", points_df)


@job
def pr_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and publish the full precision-recall curve of every scorer on each split."""
    points_df = curves.precision_recall_points(
        _read_scores(spark, data_dir), GROUP_KEYS
    )
    return Warehouse(spark, output_dir).write("pr_curve", points_df)


@job
def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed return rates in ten score bins, per scorer and split."""
    return curves.calibration_points(_read_scores(spark, data_dir), GROUP_KEYS)


@job
def recalibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each scorer on validation, and compare its test Brier score before and after.

    Publishes each scorer's slope and intercept as the table ``score_corrections``.
    """
    scores_df = filter_splits(_read_scores(spark, data_dir), VALIDATION, TEST)
    calibration_df = fit_calibration_params(filter_splits(scores_df, VALIDATION))
    calibration_df = Warehouse(spark, output_dir).write(
        "score_corrections", calibration_df
    )
    is_test = F.col("split") == TEST
    brier_before, brier_after = (
        F.avg(F.when(is_test, (probability - F.col("returned")) ** 2))
        for probability in (F.col("score"), calibrated_probability())
    )
    return (
        scores_df.join(calibration_df, "model")
        .groupBy("model")
        .agg(
            F.count_if(~is_test).alias("n_validation"),
            F.count_if(is_test).alias("n_test"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            brier_before.alias("brier_before"),
            brier_after.alias("brier_after"),
        )
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log").filter(F.col("score").isNotNull())


def _select_best_scorer(
    scores_df: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, float]:
    """Return the rows and threshold of the best scorer on validation; no rows if none qualifies."""
    model = best_model(
        evaluate(filter_splits(scores_df, VALIDATION), ["model"]), F.col("model")
    )
    selected_df = scores_df.filter(F.col("model") == F.lit(model))
    threshold = best_threshold(
        sweep_thresholds(filter_splits(selected_df, VALIDATION), ["model"])
    )
    locked_threshold = None if model is None else threshold
    warehouse.write_note(
        "scorer_selection",
        {"selected_model": model, "locked_threshold": locked_threshold},
    )
    return selected_df, threshold
