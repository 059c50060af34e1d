"""Split, encode and sample the order model's examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.calendar import calendar_fields
from returnscope.jobs import job
from returnscope.models.encoding import Encoder, FeatureSet, summarize
from returnscope.models.periods import (
    N_FOLDS,
    SPLITS,
    TRAIN,
    VALIDATION,
    filter_splits,
    summarize_splits,
    with_folds,
)
from returnscope.models.recipes import ORDER_MODEL
from returnscope.models.trees import SEED
from returnscope.operators.reshape import alias_columns
from returnscope.orders.cleaning import AMOUNT_COLUMNS, read_clean_orders
from returnscope.orders.history import EVENT_COLUMNS, with_model_features
from returnscope.runtime.scratch import materialize
from returnscope.runtime.warehouse import Warehouse

_BASE_COLUMNS = ("order_date", "region", "segment", *AMOUNT_COLUMNS, "returned")


@job
def temporal_split_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each chronological split's size and class balance, and the training class weights.

    Writes the result to the JSON report ``split_summary``.
    """
    orders = read_clean_orders(
        spark, data_dir, "order_date", "returned", *AMOUNT_COLUMNS
    )
    summary = summarize_splits(
        orders, ORDER_MODEL.periods, ORDER_MODEL.is_usable(orders)
    )
    return Warehouse(spark, output_dir).write_json("split_summary", summary)


@job
def standardized_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the numeric features using statistics from the training period only.

    Writes the means and standard deviations to the metadata note ``scaling``.
    """
    examples = read_examples(spark, data_dir)
    summary = summarize(
        filter_splits(examples, TRAIN), FeatureSet(ORDER_MODEL.features.numerics, ())
    )
    encoder = Encoder.learn(summary, standardize=True, drop_first=False)
    scaling = {"centers": encoder.centers, "scales": encoder.scales}
    Warehouse(spark, output_dir).write_note("scaling", scaling)
    return filter_splits(examples, *SPLITS).select(
        "order_id", "split", *alias_columns(encoder.scaled())
    )


@job
def onehot_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each order's active one-hot indicators, with and without drop-first encoding.

    Categories come from the training period and are written to the metadata note
    ``category_values``.
    """
    orders = read_clean_orders(spark, data_dir, *_BASE_COLUMNS)
    usable_orders = orders.filter(ORDER_MODEL.is_usable(orders))
    examples = usable_orders.select(
        "*", ORDER_MODEL.periods.split(), *alias_columns(calendar_fields())
    )
    train = examples.filter(ORDER_MODEL.periods.through(TRAIN))
    summary = summarize(train, FeatureSet((), ORDER_MODEL.features.categories))
    full_encoder = Encoder.learn(summary, standardize=False, drop_first=False)
    drop_first_encoder = Encoder.learn(summary, standardize=False, drop_first=True)
    Warehouse(spark, output_dir).write_note("category_values", full_encoder.values)
    return examples.select(
        "order_id",
        "split",
        F.lit(len(full_encoder.indicators)).alias("width"),
        F.array_compact(F.array(*full_encoder.active().values())).alias("active"),
        F.array_compact(F.array(*drop_first_encoder.active().values())).alias(
            "active_drop_first"
        ),
    )


@job
def expanding_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign the usable training orders to chronological cross-validation folds."""
    orders = read_clean_orders(spark, data_dir, "order_date", *AMOUNT_COLUMNS)
    train = orders.filter(
        ORDER_MODEL.periods.through(TRAIN) & ORDER_MODEL.is_usable(orders)
    )
    return with_folds(train.select("order_id", "order_date"), n_folds)


@job
def validation_sample(
    spark: SparkSession, data_dir: str, *, count: int = 400, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample of validation orders for inspection.

    Selects the lowest seeded hashes of the order ID, so the sample is independent of file layout.
    """
    orders = read_clean_orders(spark, data_dir, *EVENT_COLUMNS)
    periods = ORDER_MODEL.periods
    population = orders.filter(periods.through(VALIDATION) & ~periods.through(TRAIN))
    return population.orderBy(F.xxhash64(F.lit(seed), "order_id"), "order_id").limit(
        count
    )


def read_examples(
    spark: SparkSession, data_dir: str, through: str | None = None
) -> DataFrame:
    """Materialise the order model's examples, partitioned by split for repeated training scans.

    History features use only past data, so ``through`` can filter out later splits before the
    features are computed.
    """
    basket_columns = ("number_of_products", "number_of_categories")
    orders = read_clean_orders(
        spark, data_dir, "customer_id", *_BASE_COLUMNS, *basket_columns
    )
    if through:
        orders = orders.filter(ORDER_MODEL.periods.through(through))
    return materialize(ORDER_MODEL.examples(with_model_features(orders)), ["split"])
