"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, regardless of how many downstream filters reference it.

    Catalyst inlines a projected expression into every predicate it pushes down, but does not
    inline the output of a generator.
    """
    return F.explode(F.array(expr))
