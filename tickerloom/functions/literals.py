"""Safe SQL literals for values that come from data."""

from __future__ import annotations

from collections.abc import Iterable

# The dollar sign is escaped because Spark expands ${...} before it parses an expression.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def sql_in(expr: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate for ``expr``, which Spark optimizes into a hash lookup."""
    literals = ", ".join(map(sql_string, values))
    return f"{expr} IN ({literals})" if literals else "false"
