"""Run the stages of a long job in order, and resume after an interruption."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from returnscope.runtime.warehouse import Warehouse

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], DataFrame]]


def run_stage(stages: Stages, name: str) -> DataFrame:
    """Run a single stage using the stored outputs of its upstream stages."""
    if name not in stages:
        raise ValueError(f"There is no stage '{name}'; choose from {', '.join(stages)}")
    return stages[name]()


def run_stages(warehouse: Warehouse, job_name: str, stages: Stages) -> None:
    """Run ``stages`` in order, stopping at the first failure.

    An interrupted run resumes after its last completed stage. After a complete run, the next one
    starts from the first stage.
    """
    progress_name = f"{job_name}_progress"
    finished = (
        warehouse.read_note(progress_name)["finished"]
        if warehouse.has(progress_name)
        else []
    )
    if set(stages) <= set(finished):
        finished = []
    for name, stage in stages.items():
        if name in finished:
            log.info("%s: keeping finished stage %s", job_name, name)
            continue
        log.info("%s: running stage %s", job_name, name)
        stage()
        finished.append(name)
        warehouse.write_note(progress_name, {"finished": finished})
