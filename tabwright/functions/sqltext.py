"""Helpers for safely quoting SQL identifiers and literals.

Projections that repeat one expression over dozens of columns are built as SQL strings, because every
``Column`` operation is a separate call into the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

_PLAIN_TEXT_PATTERN = re.compile(r"[\w .,#/<>+-]*")


def name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Build a string literal, hex-encoding any value that the parser might unescape or substitute."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if _PLAIN_TEXT_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def number(value: float | None) -> str:
    """Build a double literal with no loss of precision."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"double('{float(value)!r}')"


def array(items: Iterable[str], element_type: str) -> str:
    """Build an array expression with an explicit cast, so that it is typed even when empty."""
    return f"CAST(array({', '.join(items)}) AS ARRAY<{element_type}>)"


def large_array_expr(items: Iterable[str], element_type: str) -> str:
    """Build an :func:`array` expression for dozens of computed elements.

    Whole-stage codegen would fuse them with the scan into one method too large to JIT-compile, which runs ten times
    slower. The no-op lambda over an empty array forces a separate operator, whose generated code Spark splits up.
    """
    return f"concat({array(items, element_type)}, transform({array((), element_type)}, item -> item))"


def isin_expr(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate for a list of strings, or ``false`` if the list is empty."""
    literals = ", ".join(map(text, values))
    return f"{expression} IN ({literals})" if literals else "false"


def finite(expression: str) -> str:
    """Cast an expression to double, replacing NaN and infinite values with null."""
    value = f"CAST({expression} AS DOUBLE)"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(
        f"{name(column)} {sql_type}" for column, sql_type in columns.items()
    )
