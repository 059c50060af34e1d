"""Exploratory analysis of return rates by dimension, including the highest and lowest groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.ranges import DISCOUNT_BINS, VALUE_BINS
from returnscope.functions.rates import return_counts, return_rate
from returnscope.jobs import job
from returnscope.operators.reshape import as_scalar_struct, document, unpivot_columns
from returnscope.orders.cleaning import read_clean_orders
from returnscope.orders.history import with_previous_return_count
from returnscope.plans.reports.significance import compare_groups
from returnscope.runtime.documents import json_record, stream_records_by_group
from returnscope.runtime.warehouse import Warehouse

HAD_RETURN = "Had previous return(s)"
NO_RETURN = "No previous return"
BUCKETED_SECTIONS = {"discount": DISCOUNT_BINS, "order_value": VALUE_BINS}
INSIGHT_SECTIONS = ("region", "discount", "order_value")

_HISTORY_INPUT_COLUMNS = ("customer_id", "order_date", "returned")


@job
def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report return rates by segment, region, priority, year, discount, value and prior returns.

    Publishes the table ``return_rates`` and the JSON document ``eda``, with a list per section.
    """
    columns = (*_HISTORY_INPUT_COLUMNS, *INSIGHT_SECTIONS, "segment", "order_priority")
    return publish_rates(
        read_clean_orders(spark, data_dir, *columns), Warehouse(spark, output_dir)
    )


@job
def business_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the regions, discount bins and value bins with the highest and lowest return rates.

    Publishes them with the prior-return test results as the JSON report ``insights``.
    """
    warehouse = Warehouse(spark, output_dir)
    orders = read_clean_orders(
        spark, data_dir, *_HISTORY_INPUT_COLUMNS, *INSIGHT_SECTIONS
    )
    rates = rates_by_section(orders, [*INSIGHT_SECTIONS, "prior_returns"])
    return publish_insights(warehouse.write("insight_rates", rates), warehouse)


def section_labels() -> dict[str, Column]:
    """Return each section's group label expression. Null and out-of-range values map to null."""
    has_prior_return = F.col("previous_return_count") > 0
    return {
        "overall": F.lit("all"),
        "segment": F.col("segment"),
        "region": F.col("region"),
        "order_priority": F.col("order_priority"),
        "year": F.year("order_date").cast("string"),
        **{name: bins.label(F.col(name)) for name, bins in BUCKETED_SECTIONS.items()},
        "prior_returns": F.when(has_prior_return, HAD_RETURN).otherwise(NO_RETURN),
    }


def rates_by_section(orders: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Compute counts and the return rate for every group in ``sections`` in a single aggregation.

    If ``previous_return_count`` is needed but missing from ``orders``, it is computed by a window
    over only the four required columns.
    """

    def unpivot_sections(df: DataFrame, names: Sequence[str]) -> DataFrame:
        labels = {
            name: label for name, label in section_labels().items() if name in names
        }
        return unpivot_columns(df, labels, "section", "group_label", keep=["returned"])

    if "prior_returns" in sections and "previous_return_count" not in orders.columns:
        history = with_previous_return_count(
            orders.select("order_id", *_HISTORY_INPUT_COLUMNS)
        )
        other_sections = [name for name in sections if name != "prior_returns"]
        unpivoted = unpivot_sections(orders, other_sections).unionByName(
            unpivot_sections(history, ["prior_returns"])
        )
    else:
        unpivoted = unpivot_sections(orders, sections)
    return unpivoted.groupBy("section", "group_label").agg(
        *return_counts(), return_rate()
    )


def publish_rates(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute and publish return rates for all sections from clean ``orders``."""
    sections = list(section_labels())
    rates = warehouse.write("return_rates", rates_by_section(orders, sections))
    records = rates.select("*", json_record(*rates.drop("section").columns))
    warehouse.write_note(
        "eda",
        stream_records_by_group(records, "section", sections, [_group_sort_key()]),
    )
    return rates


def publish_insights(
    rates: DataFrame, warehouse: Warehouse, **extra_fields: Column
) -> DataFrame:
    """Publish the groups with the highest and lowest return rates in stored ``rates``.

    The report also includes the prior-return test and any ``extra_fields``.
    """
    group_stats = F.struct("group_label", "return_rate", "n_orders")
    sort_key = F.struct(-F.col("return_rate"), _group_sort_key())
    extreme_aggs = {
        "high": F.min_by(group_stats, "place"),
        "low": F.max_by(group_stats, "place"),
    }
    fields_by_suffix = {
        "group": "group_label",
        "rate": "return_rate",
        "orders": "n_orders",
    }
    extremes = (
        rates.filter(F.col("section").isin(*INSIGHT_SECTIONS))
        .withColumn("place", sort_key)
        .groupBy("section")
        .agg(
            *(
                extreme[field].alias(f"{prefix}_{suffix}")
                for prefix, extreme in extreme_aggs.items()
                for suffix, field in fields_by_suffix.items()
            )
        )
    )
    history_groups = rates.filter(F.col("section") == "prior_returns")
    test_result = compare_groups(history_groups, F.col("group_label") == HAD_RETURN)
    section_findings = extremes.agg(
        F.sort_array(F.collect_list(F.struct("*")))
    ).scalar()
    fields = {
        "findings": section_findings,
        "prior_return_test": as_scalar_struct(test_result),
    }
    published = warehouse.write_json(
        "insights", document(warehouse.spark, **fields, **extra_fields)
    )
    return published.select(F.inline("findings"))


def _group_sort_key() -> Column:
    """Return the group sort key: bins ascending, other labels by code point, nulls last."""
    label = F.col("group_label")
    bin_positions = (
        F.when(F.col("section") == name, bins.position(label))
        for name, bins in BUCKETED_SECTIONS.items()
    )
    return F.struct(label.isNull(), F.coalesce(*bin_positions), label)
