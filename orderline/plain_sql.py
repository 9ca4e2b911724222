"""Reference DuckDB SQL for each exact query, used by the tests to verify results.

Each statement is named after its query and stored in the `sql` directory of the query's package.
A `${name}` placeholder expands to the text of another statement.
"""

import re
from functools import cache
from pathlib import Path


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Load a statement and expand its placeholders so it runs standalone on the stored tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_statement(match[1]), sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
