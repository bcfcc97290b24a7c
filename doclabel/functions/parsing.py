"""Strict conversion of text fields to typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Accepted number and timestamp formats in input files. Surrounding whitespace is invalid.
INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        pattern = INTEGER
    elif isinstance(data_type, FractionalType):
        pattern = DECIMAL
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        pattern = TIMESTAMP
    else:
        return text.try_cast(data_type)
    return F.when(text.rlike(pattern), text.try_cast(data_type))
