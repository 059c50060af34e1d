"""Tests for published outputs, scratch storage and restartable stages."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from returnscope.runtime import files, scratch
from returnscope.runtime import warehouse as warehouse_module
from returnscope.runtime.actions import collect_bounded, run_concurrently
from returnscope.runtime.documents import json_record, stream_records_by_group
from returnscope.runtime.stages import run_stage, run_stages
from tests.builders import stopping_at
from tests.comparison import assert_same_rows


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


@pytest.mark.parametrize("method", ["write", "write_csv", "write_json"])
def test_outputs_round_trip_and_are_replaced_on_rerun(spark, warehouse, method):
    rows = [("", 0.1 + 0.2, date(2020, 2, 29), True), (None, -1e-300, None, None)]
    df = spark.createDataFrame(rows, "text string, x double, day date, flag boolean")
    write = getattr(warehouse, method)
    first_df = write("things", df)
    assert write("things", df.limit(0)).isEmpty()
    assert (
        sorted(map(tuple, first_df.collect()), key=repr) == rows
        and first_df.dtypes == df.dtypes
    )


def test_partitioned_tables_preserve_column_order(spark, warehouse):
    rows = [("2020", 1), (None, 2)]
    assert_same_rows(warehouse.write("things", pairs(spark, *rows), ["key"]), rows)


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.write("things", pairs(spark, ("a", 1)))
    with stopping_at("things", version=2):
        warehouse.write("things", pairs(spark, ("b", 2)))
    assert_same_rows(warehouse.read("things"), [("a", 1)])


def test_superseded_excludes_active_and_in_progress_folders(spark, warehouse):
    warehouse.write("things", pairs(spark, ("a", 1)))
    old_path = warehouse.location("things")
    warehouse.write("things", pairs(spark, ("a", 2)))
    warehouse.append("things", pairs(spark, ("b", 3)), batch=0)
    with warehouse.replacing("things") as staging_path:
        files.create_text(spark, f"{staging_path}/part", "")
        assert warehouse.superseded("things") == [old_path]


def test_reading_unpublished_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="'things' has not been published"):
        warehouse.read("things")


def test_append_is_idempotent_per_batch(spark, warehouse):
    for batch in (0, 0, 1, 1):
        warehouse.append("things", pairs(spark, ("a", batch)), batch)
    assert_same_rows(warehouse.read("things"), [("a", 0), ("a", 1)])


def test_appends_use_tiered_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_CHANGES", 2)
    for batch in (0, 1, 1, 2, 3, 3, 4):
        warehouse.append("things", spark.range(batch, batch + 1), batch)
    df = warehouse.read("things")
    assert_same_rows(df, zip(range(5)))
    assert len({Path(path).parent for path in df.inputFiles()}) == 2


def test_table_failing_validation_is_not_published(spark, warehouse):
    warehouse.write("things", spark.range(1))
    with pytest.raises(ZeroDivisionError):
        warehouse.write("things", spark.range(0), check=lambda df: 1 / df.count())
    assert_same_rows(warehouse.read("things"), [[0]])


def test_document_streams_long_and_empty_lists_in_order(spark, warehouse):
    part = F.when(F.col("id") == 7, "a").otherwise("z").alias("part")
    df = spark.range(30_001).select(part, "id", json_record("id"))
    records_by_group = stream_records_by_group(
        df, "part", ["z", "none", "a"], [F.desc("id")]
    )
    warehouse.write_note("report", {"day": date(2020, 1, 1), "lists": records_by_group})
    large_group = [{"id": row_id} for row_id in range(30_000, -1, -1) if row_id != 7]
    expected = {
        "day": "2020-01-01",
        "lists": {"z": large_group, "none": [], "a": [{"id": 7}]},
    }
    assert warehouse.read_note("report") == expected


def test_upserts_keep_latest_row_through_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_CHANGES", 3)
    expected = {}
    for batch, changed_keys in enumerate(["abc", "b", "bd", "a", "de"]):
        changes = dict.fromkeys(changed_keys, batch)
        warehouse.upsert("things", pairs(spark, *changes.items()), "key", batch)
        expected |= changes
        assert_same_rows(warehouse.read("things"), expected.items())
        assert warehouse.last_batch("things") == batch


def test_concurrent_writers_cannot_publish_same_version(warehouse):
    with pytest.raises(FileExistsError), warehouse.replacing("note"):
        warehouse.write_note("note", {"writer": "faster"})
    assert warehouse.read_note("note") == {"writer": "faster"}


def test_scratch_tables_use_shared_folder_and_are_cleaned_up(spark):
    shared_folder = scratch.get_shared_folder(spark)
    assert shared_folder == spark.conf.get(
        scratch.CHECKPOINT_SETTING, shared_folder
    ).rstrip("/")
    with scratch.staged(spark, spark.range(3)) as staged_df:
        folder = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert (
            folder.is_relative_to(urlparse(shared_folder).path)
            and staged_df.count() == 3
        )
    assert not files.exists(spark, str(folder)) and files.exists(spark, shared_folder)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="at most 4 things"):
        collect_bounded(spark.range(5), 4, "things")


def test_concurrent_actions_preserve_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(9).count, lambda: "quick") == [
        9,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_stages_resume_after_failure_and_rerun_after_success(warehouse):
    calls, failing_stages = [], {"second"}

    def make_stage(name):
        def run():
            calls.append(name)
            if name in failing_stages:
                raise RuntimeError(name)

        return run

    stages = {name: make_stage(name) for name in ("first", "second", "third")}
    with pytest.raises(RuntimeError):
        run_stages(warehouse, "job", stages)
    failing_stages.clear()
    run_stages(warehouse, "job", stages)
    assert calls == ["first", "second", "second", "third"]
    run_stages(warehouse, "job", stages)
    assert calls[4:] == list(stages)
    with pytest.raises(ValueError, match="no stage 'fourth'"):
        run_stage(stages, "fourth")
