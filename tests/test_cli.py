"""Tests for the command-line interface."""

import inspect

import pytest

from returnscope import cli
from returnscope.jobs import all_jobs


def test_every_job_accepts_spark_and_data_dir_and_has_help_text(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    for name, job in all_jobs().items():
        inspect.signature(job).bind("spark", "data_dir")
        assert name in help_text and inspect.getdoc(job).splitlines()[0].endswith(".")
