"""Aggregation and ratio helpers shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column | str) -> Column:
    """The exact sum of whole dollars as ``decimal(38,0)``; null over no values."""
    return F.sum(amount).cast("decimal(38,0)")


def total_or_zero(amount: Column | str) -> Column:
    """Like :func:`total`, but return 0 if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,0)")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0.

    Dividing two high-precision decimals directly would keep only six decimal places.
    """
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
