"""Arithmetic on array columns of a known length.

The sums are written out term by term. That keeps them inside generated code, where
``aggregate`` and ``zip_with`` would be interpreted row by row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def dot(left: str, right: str, length: int) -> Column:
    """The dot product of two array columns, in double precision."""
    return _sum_expressions(
        [f"double({left}[{i}]) * {right}[{i}]" for i in range(length)]
    )


def squared_distance(left: str, right: str, length: int) -> Column:
    """The squared Euclidean distance of two array columns, in double precision."""
    return _sum_expressions(
        [f"pow(double({left}[{i}]) - {right}[{i}], 2)" for i in range(length)]
    )


def _sum_expressions(terms: list[str]) -> Column:
    return expr(" + ".join(terms) or "double(null)")
