"""Calendar month helpers for date columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(column: str) -> Column:
    """Truncate a date to the first of its month. Group by this, then format the few result rows."""
    return F.trunc(column, "month")


def format_year_month(column: str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(column, "yyyy-MM")
