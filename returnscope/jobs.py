"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("returnscope.plans", "returnscope.streaming")
_job_registry: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a CLI job and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job modules and return all registered jobs, keyed by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
