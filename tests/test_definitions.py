"""Tests for the reference SQL definitions that job results must match."""

import pytest

from returnscope.definitions import definition_files
from returnscope.jobs import all_jobs
from returnscope.sources.schemas import SCHEMAS
from tests.builders import append_rows, load

JOBS = all_jobs()
JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in definition_files()]

# On empty input, these jobs still emit a row per column or table, while their SQL returns no rows.
EMPTY_INPUT_ROW_COUNTS = {"numeric_summary": 4, "primary_key_checks": 5}


@pytest.fixture(scope="module")
def empty(tiny, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_rows(data_dir, table, load(tiny, table).slice(0, 0))
    return str(data_dir)


def test_every_definition_is_used_by_a_job_or_another_definition():
    sql_texts = [
        path.read_text(encoding="utf-8") for path in definition_files().values()
    ]
    for name in definition_files():
        assert name in JOBS or any(f"${{{name}}}" in sql for sql in sql_texts), name
