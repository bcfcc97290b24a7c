"""Calendar periods. Results for TIMESTAMP_NTZ values do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")
