"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnscope.plans.loading.exports import read_order_exports
from returnscope.streaming import exports, orders, requests
from tests.builders import append_rows, load, order, stopping_at
from tests.comparison import assert_matches_definition, assert_same_rows, query


@pytest.fixture(autouse=True)
def two_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def run_with_failure_and_restart(
    job, tables, source, data, warehouse, failing_output, *, after
):
    """Stream each table in three random chunks, fail in the second micro-batch, then restart."""
    chunks = {}
    for table in tables:
        rows = load(source, table)
        shuffled_indices = np.random.default_rng(6).permutation(len(rows))
        chunks[table] = [
            rows.take(indices) for indices in np.array_split(shuffled_indices, 3)
        ]
        append_rows(data, table, chunks[table][0])
        append_rows(data, table, chunks[table][1])
    with stopping_at(failing_output, version=2, after=after):
        job(warehouse.spark, data, warehouse.root, files_per_batch=1)
    for table in tables:
        append_rows(data, table, chunks[table][2])
    return job(warehouse.spark, data, warehouse.root, files_per_batch=1)


@pytest.mark.parametrize(
    "after", [False, True], ids=["stop before write", "stop after write"]
)
def test_customer_state_matches_batch_after_restart(
    spark, tiny, data, warehouse, after
):
    job = orders.stream_customer_state
    tables = ["labeled_orders"]
    output = "customer_state"
    state = run_with_failure_and_restart(
        job, tables, tiny, data, warehouse, output, after=after
    )
    assert_matches_definition(state, job.__name__, tiny)


def test_order_labels_match_batch_after_restart(spark, tiny, data, warehouse):
    job = orders.stream_order_labels
    tables = ["shop_orders", "order_returns"]
    labels = run_with_failure_and_restart(
        job, tables, tiny, data, warehouse, "live_order_labels", after=True
    )
    assert_matches_definition(labels, job.__name__, tiny)


def test_request_counts_match_batch_after_restart(spark, small, data, warehouse):
    append_rows(data, "labeled_orders", load(small, "labeled_orders"))
    job = requests.stream_request_monitor
    tables = ["score_requests"]
    output = "request_counts"
    counts = run_with_failure_and_restart(
        job, tables, small, data, warehouse, output, after=True
    )
    assert_matches_definition(counts, job.__name__, small)


def test_hourly_buckets_use_utc_in_any_session_time_zone(spark, data, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    append_rows(data, "labeled_orders", [order("A", "C", None)])
    request = {
        "request_id": 1,
        "received_at": datetime(2021, 1, 1, 9, 59, 59, 999_999, UTC),
    }
    append_rows(data, "score_requests", [request] * 3)
    expected = [(datetime(2021, 1, 1, 9, tzinfo=UTC), "malformed", 3, 1)]
    assert_same_rows(requests.stream_request_monitor(spark, data), expected)


def test_export_ledger_matches_batch_after_restart(spark, small, data, warehouse):
    job = exports.stream_export_ingest
    tables, output = ["export_files"], "ingest_ledger"
    ledger = run_with_failure_and_restart(
        job, tables, small, data, warehouse, output, after=False
    )
    lines = read_order_exports(spark, small, warehouse.root)
    rejected = warehouse.read("exported_orders_quarantine")
    assert_same_rows(warehouse.read("ingested_lines"), lines)
    assert_same_rows(warehouse.read("ingest_quarantine"), rejected)

    aggregates = [
        F.count("*"),
        F.sum("sales"),
        F.min("order_date"),
        F.max("order_date"),
    ]
    load_stats = ledger.filter("n_loaded > 0").drop("n_rejected")
    assert_same_rows(load_stats, lines.groupBy("file_name").agg(*aggregates))
    rejected_counts = ledger.filter("n_rejected > 0").select("file_name", "n_rejected")
    assert_same_rows(rejected_counts, rejected.groupBy("file_name").count())
    expected_files = query(
        small, "SELECT file_name FROM export_files WHERE kind = 'orders'"
    )
    assert_same_rows(ledger.select("file_name"), expected_files)


def test_stream_can_start_with_empty_source_directory(spark, tmp_path, warehouse):
    (tmp_path / "labeled_orders.parquet").mkdir()
    assert orders.stream_customer_state(spark, str(tmp_path), warehouse.root).isEmpty()
    append_rows(tmp_path, "labeled_orders", [order("A", "C", None)])
    assert (
        orders.stream_customer_state(spark, str(tmp_path), warehouse.root).count() == 1
    )
