"""Ratios and percentages that default to 0 on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `safe_ratio` as a percentage, rounded half-up to two decimal places."""
    return F.round(safe_ratio(numerator, denominator) * 100, 2)
