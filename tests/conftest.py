"""Fixtures shared by all tests."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from returnscope.models.recipes import ORDER_MODEL, PLACEMENT_MODEL
from returnscope.models.trees import FIT_TASKS_SETTING
from returnscope.operators.slicing import MIN_SLICE_ROWS_SETTING
from returnscope.runtime.warehouse import Warehouse
from returnscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            FIT_TASKS_SETTING: "2",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def data(tmp_path) -> str:
    """Create an empty directory for the test's input tables."""
    (tmp_path / "data").mkdir()
    return str(tmp_path / "data")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-data code paths (group slicing and shuffle joins) on small inputs."""
    configure(
        {MIN_SLICE_ROWS_SETTING: "16", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def few_trees(monkeypatch):
    """Shrink the tree ensembles for tests that do not depend on model quality."""
    for recipe in (ORDER_MODEL, PLACEMENT_MODEL):
        for name in ("forest", "boosted"):
            small_candidate = replace(recipe.candidates[name], n_trees=3)
            monkeypatch.setitem(recipe.candidates, name, small_candidate)
