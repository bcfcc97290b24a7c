"""Column expressions for model predictions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from doclabel.functions.logic import column


def is_misclassified(
    label: Column | str = "label", prediction: Column | str = "prediction"
) -> Column:
    """Return whether a labelled row has an incorrect or null prediction."""
    label = column(label)
    return label.isNotNull() & ~label.eqNullSafe(column(prediction))


def confidence(probability: Column | str = "probability") -> Column:
    """Return the highest class probability, or null if it is missing or outside [0, 1]."""
    max_probability = F.array_max(probability)
    return F.when(max_probability.between(0.0, 1.0), max_probability)


def to_array_index(index: Column | str) -> Column:
    """Cast a class index from double to int, returning null unless it is a non-negative integer."""
    index = column(index)
    int_index = index.try_cast("int")
    return F.when((int_index == index) & (int_index >= 0), int_index)


def string_array(values: Sequence[str]) -> Column:
    """Build an array literal that is typed ``array<string>`` even when empty."""
    return F.lit(list(values)).cast("array<string>")


def index_of(values: Sequence[str], col: Column | str) -> Column:
    """Return the zero-based index of ``col`` in ``values``, or null if it is not found."""
    position = F.array_position(string_array(values), column(col).cast("string"))
    return F.nullifzero(position).cast("int") - 1
