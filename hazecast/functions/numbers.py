"""Missing-value and rounding helpers. The library represents missing numbers as null, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: str) -> Column:
    """Replace NaN with null, leaving infinite values unchanged."""
    return F.expr(f"nanvl(`{column}`, NULL)")


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Null input yields null."""
    return F.abs(value) < float("inf")


def round_to_tenth(value: Column) -> Column:
    """Round half up to one decimal place using double-precision arithmetic."""
    return F.floor(value * 10 + 0.5) / 10
