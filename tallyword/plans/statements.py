"""Load the SQL statements stored alongside the jobs."""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.parent.rglob("sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the DuckDB statement in `<name>.sql`, expanding each `{{other}}` to that statement as a subquery."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_statement(match[1])})", template)
