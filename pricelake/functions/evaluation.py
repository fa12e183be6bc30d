"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive projection so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines the projected expression into the filter. A generator with one output
    row blocks the pushdown.
    """
    return explode(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once and pass the result to `body`, which may reference it several times."""
    return transform(array(expr), body)[0]
