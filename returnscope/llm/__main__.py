"""CLI entry point for corpus jobs: ``python -m returnscope.llm JOB --data DIR [options]``."""

from returnscope.cli import main
from returnscope.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
