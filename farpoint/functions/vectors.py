"""Distance expressions over plain columns and fixed-length double arrays.

The expressions are unrolled over the dimension count known when the plan is built,
so they stay inside whole-stage code generation instead of running a
higher-order-function interpreter per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(name: str) -> Column:
    return F.col(name).cast("double")


def squared_terms(xs: Sequence[Column], cs: Sequence[Column]) -> list[Column]:
    """``(x_i - c_i)^2`` for each dimension."""
    terms = []
    for x, c in zip(xs, cs):
        diff = x - c
        terms.append(diff * diff)
    return terms


def sum_columns(terms: Sequence[Column]) -> Column:
    """Balanced sum of many columns (keeps generated code shallow)."""
    terms = list(terms)
    if not terms:
        return F.lit(0.0)
    while len(terms) > 1:
        paired = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]


def array_items(arr: Column | str, d: int) -> list[Column]:
    arr = F.col(arr) if isinstance(arr, str) else arr
    return [arr.getItem(i) for i in range(d)]


def squared_distance(xs: Sequence[Column], cs: Sequence[Column]) -> Column:
    return sum_columns(squared_terms(xs, cs))


def euclidean(xs: Sequence[Column], cs: Sequence[Column]) -> Column:
    """Unsquared Euclidean distance between two equally long column lists."""
    return F.sqrt(squared_distance(xs, cs))
