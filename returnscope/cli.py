"""Command-line interface: ``python -m returnscope JOB --data DIR [--output DIR] [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from returnscope.jobs import all_jobs
from returnscope.runtime.warehouse import Warehouse
from returnscope.session import build_session

WRITERS = {
    "parquet": Warehouse.write,
    "csv": Warehouse.write_csv,
    "json": Warehouse.write_json,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run a job, print the first rows of its result, and optionally save the full result."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data")
    output_dir = options.pop("output")
    save_as = options.pop("save_as")
    n_preview_rows = options.pop("show")
    write = WRITERS[options.pop("format")]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("returnscope").setLevel(logging.INFO)

    spark = build_session()
    warehouse = Warehouse(spark, output_dir)
    job_func = jobs[job_name]
    writes_output = "output_dir" in inspect.signature(job_func).parameters
    if writes_output:
        options["output_dir"] = warehouse.root
    result = job_func(spark, data_dir, **options)
    if save_as:
        result = write(warehouse, save_as, result)
    result.show(n_preview_rows, truncate=40)
    if writes_output or save_as:
        print(f"Outputs are in {warehouse.root}")


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="returnscope", description="Order-return analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job_func in jobs.items():
        description = inspect.getdoc(job_func).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(job_name, help=summary, description=description),
            job_func,
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job_func: Callable) -> None:
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the input tables"
    )
    parser.add_argument("--output", metavar="DIR", help="folder to publish to")
    parser.add_argument(
        "--save-as", metavar="TABLE", help="also publish the result as this table"
    )
    parser.add_argument(
        "--format", choices=WRITERS, default="parquet", help="of --save-as"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    for parameter in inspect.signature(job_func).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=str if parameter.default is None else type(parameter.default),
                default=parameter.default,
                help="default: %(default)r",
            )
