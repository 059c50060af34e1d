"""Reference SQL definitions of job results.

Most jobs have an adjacent ``.sql`` file that defines the expected result in DuckDB SQL, written for
simplicity rather than scale. It documents the job, and tests compare the job's output against it.
A ``${name}`` placeholder expands to another definition as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def get_sql_definition(name: str) -> str:
    """Return a self-contained query over the input tables, inlining referenced definitions."""
    template = Template(definition_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{get_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
