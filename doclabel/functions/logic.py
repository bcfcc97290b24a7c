"""General-purpose column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_where(col: Column | str, condition: Column) -> Column:
    """Sum ``col`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, column(col)).otherwise(0))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it.

    Without this, an expression inside an array function's lambda is evaluated for every element.
    """
    return F.transform(F.array(expr), lambda x: func(x))[0]


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact for large values."""
    return F.call_function("div", column(dividend), F.lit(divisor))
