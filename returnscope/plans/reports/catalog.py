"""Catalogue of predefined Spark SQL reports on the clean orders."""

import textwrap
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.jobs import job
from returnscope.operators.ranking import top_ranked
from returnscope.operators.reshape import union_all
from returnscope.operators.running_totals import number_rows
from returnscope.orders.cleaning import read_clean_orders
from returnscope.orders.history import with_previous_return_count
from returnscope.runtime.documents import json_record, stream_records_by_group
from returnscope.runtime.scratch import materialize, staged
from returnscope.runtime.warehouse import Warehouse

# The temp view name is shared across the session, so hold this lock until the query is analysed.
_view_lock = threading.Lock()


@dataclass(frozen=True)
class Report:
    """A report defined by a SQL query on the ``clean_orders`` view.

    The query returns ``n_orders`` and ``n_returns`` for each value of its ``label`` column.
    ``reads`` lists the required input columns other than ``returned``, ``order`` holds ascending
    sort keys, and ``limit`` is an optional maximum row count.
    """

    title: str
    reads: tuple[str, ...]
    label: str
    order: tuple[str, ...]
    query: str
    limit: int | None = None

    @property
    def statement(self) -> str:
        """The full SQL statement, including ``ORDER BY`` and any ``LIMIT`` clause."""
        statement = (
            f"{textwrap.dedent(self.query).strip()}\nORDER BY {', '.join(self.order)}"
        )
        return f"{statement}\nLIMIT {self.limit}" if self.limit else statement

    def run(self, orders: DataFrame) -> DataFrame:
        """Run the report on ``orders``, adding each row's sort position as ``rank_no``."""
        result = query_orders(orders, self.query)
        sort_keys = list(map(F.expr, self.order))
        if self.limit:
            return top_ranked(result, sort_keys, self.limit)
        ranked = number_rows(materialize(result), [], sort_keys, "rank_no")
        return ranked.withColumn("rank_no", F.col("rank_no").cast("int"))


def query_orders(
    orders: DataFrame, statement: str, parameters: dict | None = None
) -> DataFrame:
    """Register ``orders`` as the temp view ``clean_orders`` and run a Spark SQL statement.

    Bind values to ``:name`` markers through ``parameters``; never interpolate them into the SQL.
    """
    with _view_lock:
        orders.createOrReplaceTempView("clean_orders")
        return orders.sparkSession.sql(statement, parameters)


_COUNTS_SQL = "count(*) AS n_orders, count_if(returned = 1) AS n_returns"


def _build_rate_report(column: str, title: str) -> Report:
    return Report(
        title,
        reads=(column,),
        label=column,
        order=("-return_rate", f"{column} IS NULL", column),
        query=f"""
            SELECT {column}, {_COUNTS_SQL}, avg(returned) AS return_rate
            FROM clean_orders
            GROUP BY ALL""",
    )


REPORTS = {
    "overall": Report(
        "Share of all orders that were returned",
        reads=(),
        label="scope",
        order=("scope",),
        limit=1,
        query=f"SELECT 'all' AS scope, {_COUNTS_SQL}, avg(returned) AS return_rate FROM clean_orders",
    ),
    "by_segment": _build_rate_report("segment", "Returns in each customer segment"),
    "by_region": _build_rate_report("region", "Returns in each region"),
    "order_size_by_status": Report(
        "Mean size of returned and of kept orders",
        reads=("order_value", "discount", "quantity"),
        label="return_status",
        order=("return_status",),
        limit=2,
        query=f"""
            SELECT if(returned = 1, 'Returned', 'Not returned') AS return_status, {_COUNTS_SQL},
                avg(order_value) AS avg_order_value,
                avg(discount) AS avg_discount,
                avg(quantity) AS avg_quantity
            FROM clean_orders
            GROUP BY ALL""",
    ),
    "top_repeat_returners": Report(
        "Repeat customers who return the most",
        reads=("customer_id", "order_value"),
        label="customer_id",
        order=("-customer_return_rate", "-n_orders", "customer_id"),
        limit=15,
        query=f"""
            SELECT customer_id, {_COUNTS_SQL},
                avg(returned) AS customer_return_rate, avg(order_value) AS avg_order_value
            FROM clean_orders
            GROUP BY ALL
            HAVING n_orders >= 3""",
    ),
    "discount_buckets": Report(
        "Returns at each level of discount",
        reads=("discount",),
        label="discount_bucket",
        order=("-return_rate", "discount_bucket"),
        limit=4,
        query=f"""
            SELECT
                CASE WHEN discount = 0 THEN '0%' WHEN discount <= 0.2 THEN '0-20%'
                    WHEN discount <= 0.4 THEN '20-40%' ELSE '>40%' END AS discount_bucket,
                {_COUNTS_SQL}, avg(returned) AS return_rate
            FROM clean_orders
            GROUP BY ALL""",
    ),
    "above_average_customers": Report(
        "Established customers who return more than the average",
        reads=("customer_id",),
        label="customer_id",
        order=("-customer_return_rate", "customer_id"),
        limit=10,
        query=f"""
            WITH customers AS (SELECT customer_id, {_COUNTS_SQL} FROM clean_orders GROUP BY ALL),
            rates AS (
                SELECT *, n_returns / n_orders AS customer_return_rate,
                    (SELECT sum(n_returns) / sum(n_orders) FROM customers) AS overall_return_rate
                FROM customers)
            SELECT * FROM rates
            WHERE n_orders >= 5 AND customer_return_rate > overall_return_rate""",
    ),
    "prior_return_groups": Report(
        "Returns of orders placed after an earlier return, and of all others",
        reads=("previous_return_count",),
        label="history_group",
        order=("history_group",),
        limit=2,
        query=f"""
            SELECT
                if(previous_return_count > 0, 'had_previous_return', 'no_previous_return')
                    AS history_group,
                {_COUNTS_SQL}, avg(returned) AS subsequent_return_rate
            FROM clean_orders
            GROUP BY ALL""",
    ),
}


@job
def run_report(
    spark: SparkSession, data_dir: str, *, name: str = "overall"
) -> DataFrame:
    """Run a catalogue report by name."""
    if name not in REPORTS:
        raise ValueError(
            f"There is no report '{name}'; choose from {', '.join(REPORTS)}"
        )
    return REPORTS[name].run(
        _read_report_orders(spark, data_dir, set(REPORTS[name].reads))
    )


@job
def run_sql(
    spark: SparkSession, data_dir: str, *, statement: str = "SELECT * FROM clean_orders"
) -> DataFrame:
    """Run an ad hoc Spark SQL statement against the ``clean_orders`` view."""
    return query_orders(read_clean_orders(spark, data_dir), statement)


@job
def order_size_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean value, discount and quantity of returned and non-returned orders."""
    return run_report(spark, data_dir, name="order_size_by_status").drop(
        "n_returns", "rank_no"
    )


@job
def discount_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the return rate by discount bucket; null discounts fall in the highest bucket."""
    return run_report(spark, data_dir, name="discount_buckets").drop("rank_no")


@job
def prior_return_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare return rates for orders with and without a prior return by the same customer."""
    return run_report(spark, data_dir, name="prior_return_groups").drop("rank_no")


@job
def top_repeat_returners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 15 customers by return rate among those with at least three orders."""
    return _move_rank_after_key(
        run_report(spark, data_dir, name="top_repeat_returners")
    )


@job
def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten customers with at least five orders and an above-average return rate."""
    return _move_rank_after_key(
        run_report(spark, data_dir, name="above_average_customers")
    )


@job
def report_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all catalogue reports as one job.

    Publishes the table ``report_rows``, and the JSON document ``report_catalog`` with each report's
    title, columns, rows and SQL statement. Returns the counts and rates for every report row.
    """
    columns = {column for report in REPORTS.values() for column in report.reads}
    with staged(spark, _read_report_orders(spark, data_dir, columns)) as orders:
        return publish_catalog(orders, Warehouse(spark, output_dir))


def publish_catalog(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish all reports on stored ``orders``, which must include ``previous_return_count``."""
    results = {name: report.run(orders) for name, report in REPORTS.items()}
    report_rows = union_all(
        result.select(
            F.lit(name).alias("report"),
            F.col("rank_no").alias("row_no"),
            F.col(REPORTS[name].label).alias("label"),
            "n_orders",
            "n_returns",
            F.try_divide("n_returns", "n_orders").alias("return_rate"),
            json_record(*result.columns),
        )
        for name, result in results.items()
    )
    stored = warehouse.write("report_rows", report_rows)
    entries = {
        name: {
            "title": REPORTS[name].title,
            "columns": results[name].columns,
            "rows": records,
            "statement": REPORTS[name].statement,
        }
        for name, records in stream_records_by_group(
            stored, "report", list(REPORTS), ["row_no"]
        ).items()
    }
    warehouse.write_note("report_catalog", entries)
    return stored.drop("record")


def _read_report_orders(
    spark: SparkSession, data_dir: str, columns: set[str]
) -> DataFrame:
    """Read ``returned`` and ``columns`` from clean orders, computing history only if requested."""
    if "previous_return_count" not in columns:
        return read_clean_orders(spark, data_dir, "returned", *sorted(columns))
    input_columns = columns - {"previous_return_count"} | {"customer_id", "order_date"}
    orders = with_previous_return_count(
        read_clean_orders(spark, data_dir, "returned", *sorted(input_columns))
    )
    return orders.select("returned", *sorted(columns))


def _move_rank_after_key(df: DataFrame) -> DataFrame:
    key, *metric_columns = df.drop("rank_no").columns
    return df.select(key, "rank_no", *metric_columns)
