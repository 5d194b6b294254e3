"""Helpers for quoting identifiers and building literals in Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def identifier(name: str) -> str:
    """Quote a column name so that it can contain dots, spaces and keywords."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def double(value: float | None) -> str:
    """Build a double literal with full precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array(elements: Iterable[str], element_type: str) -> str:
    """Build an array expression that has the given element type even when it is empty."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"


def text_array(values: Iterable[str]) -> str:
    """Build an array literal of strings."""
    return array(map(text, values), "string")


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for each entry of a name-to-expression mapping."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]
