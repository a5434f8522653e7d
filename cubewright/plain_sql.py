"""Reference implementations of the queries in plain DuckDB SQL.

A `<query>.sql` file next to each query's module computes the same result as simply as possible,
without regard for scale. The tests compare the two. A file can include another with `{{name}}`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from cubewright.plans import layout

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")

_COLUMN_LISTS = {
    "cube_columns": layout.CUBE_COLUMNS,
    "copied_columns": layout.COPIED_COLUMNS,
    "digest_columns": layout.DIGEST_COLUMNS,
    "renamed_columns": [
        f"{source} AS {name}" for name, source in layout.RENAMED_COLUMNS.items()
    ],
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_plain_sql(name: str) -> str:
    """Return the SQL for query `name` with its default arguments. It reads the tables as views."""
    if name in _COLUMN_LISTS:
        return ", ".join(_COLUMN_LISTS[name])
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each `{{name}}` placeholder with the statement or column list of that name."""
    return _INCLUDE_PATTERN.sub(lambda match: load_plain_sql(match[1]), statement)
