"""Shared expressions. All use Spark built-in functions and run entirely in the JVM.

``dates``, ``exact``, ``measures`` and ``sketches`` return SQL strings so that catalog views and DataFrames share
the same definitions; ``alias_exprs`` converts them to columns. ``text`` and ``parsing`` return columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_exprs(**expressions: str | Column) -> list[Column]:
    """Return each expression as a column aliased to its keyword, for use in ``select``, ``groupBy`` or ``agg``."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def alias_exprs_once(**expressions: str | Column) -> Column:
    """Like ``alias_exprs``, but avoid re-evaluating expensive expressions in a ``select``.

    Predicate pushdown would copy them into every downstream filter that references their columns.
    Wrapping them in a single-row generator acts as an optimisation barrier.
    """
    return F.inline(F.array(F.struct(*alias_exprs(**expressions))))
