"""Validation and quoting of SQL identifiers."""

from __future__ import annotations

import re

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)


def validate_identifier(name: str) -> str:
    """Validate that a schema, table or view name is safe to use unquoted in SQL, and return it."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name


def quote_identifier(column: str) -> str:
    """Escape and backtick-quote a column name for Spark SQL."""
    return "`" + column.replace("`", "``") + "`"
