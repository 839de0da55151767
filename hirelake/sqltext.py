"""Reference SQL that defines the expected result of each query.

The statements target DuckDB, with each input table exposed as a view of the same name, and are
not optimized for speed. Tests compare the Spark jobs against them. They are stored in ``sql``
directories next to the jobs, and a ``{{name}}`` placeholder includes the file ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and trained models have none."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load a SQL statement, recursively expanding its includes."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: "\n" + load_sql(match[1]), template)
