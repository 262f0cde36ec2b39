"""Quoting for SQL identifiers and string literals."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote an arbitrary column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
