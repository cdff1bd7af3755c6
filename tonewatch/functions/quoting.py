"""Safe quoting for literals and identifiers interpolated into SQL."""

from __future__ import annotations

import re


def sql_string(value: str) -> str:
    """Build a SQL string literal, Unicode-escaping quotes, backslashes and the ``$`` that starts a ``${variable}``."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def sql_name(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_qualified_name(name: str) -> str:
    """Quote each part of a database or ``database.table`` name with backticks."""
    return ".".join(map(sql_name, name.split(".")))
