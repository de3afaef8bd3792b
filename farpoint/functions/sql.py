"""Wide expressions written as SQL text.

Expressions over dozens of columns (distances, completeness checks, per-column
aggregates) are parsed by Spark from one SQL string instead of being assembled
operator by operator from Python, which keeps plan construction fast.  The plans
are the same either way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A SQL string literal for ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_double(name: str) -> str:
    return f"CAST({ident(name)} AS DOUBLE)"


def balanced_sum(terms: Sequence[str]) -> str:
    """``a + b + ...`` as a balanced tree (shallow generated code)."""
    terms = list(terms)
    if not terms:
        return "0D"
    while len(terms) > 1:
        paired = [f"({terms[i]} + {terms[i + 1]})" for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]


def squared_terms(xs: Sequence[str], cs: Sequence[str]) -> list[str]:
    return [f"(({x}) - ({c})) * (({x}) - ({c}))" for x, c in zip(xs, cs)]


def items(array: str, d: int) -> list[str]:
    return [f"{ident(array)}[{i}]" for i in range(d)]


def euclidean(xs: Sequence[str], cs: Sequence[str]) -> Column:
    """Euclidean distance between two equally long lists of SQL expressions."""
    return F.expr(f"sqrt({balanced_sum(squared_terms(xs, cs))})")


def all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{ident(c)} IS NOT NULL" for c in columns))


def exprs(texts: Sequence[str]) -> list[Column]:
    return [F.expr(t) for t in texts]
