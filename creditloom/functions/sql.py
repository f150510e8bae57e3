"""Helpers for quoting and building SQL strings."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles and strings are safely escaped."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Also escape dollar signs to prevent Spark's ${...} variable substitution before parsing.
        return (
            "'"
            + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def literals(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name`` for ``selectExpr``."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def as_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert each entry to an aliased ``Column`` for ``agg`` and ``groupBy``."""
    return [F.expr(expression) for expression in alias_expressions(expressions)]


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into the given rows of named expressions."""
    structs = (f"struct({', '.join(alias_expressions(row))})" for row in rows)
    return f"inline(array({', '.join(structs)}))"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression in a single-row generator to evaluate it once per input row.

    The optimiser would otherwise inline it into downstream filters and lambdas.
    """
    return f"explode_outer(array({expression}))"


def as_double(name: str) -> str:
    """Cast the named column to double."""
    return f"CAST({quote_identifier(name)} AS DOUBLE)"


def double_array(columns: Iterable[str]) -> str:
    """Combine the columns into an array of doubles, preserving nulls."""
    return f"array({', '.join(map(as_double, columns))})"
