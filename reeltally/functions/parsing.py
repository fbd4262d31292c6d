"""Parse numbers and dates from strings. Invalid input returns null instead of raising.

Spark's casts are more lenient than these formats (they accept ``2000`` as a date and ``1e3`` as a
number), so the input is validated against a regex first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reeltally import schemas

_PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_PADDED_NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
_YEAR_MONTH_DAY_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2} [A-Za-z]{3} (?!0000)[0-9]{4}\z"


def plain_number(text: Column, kind: DecimalType) -> Column:
    """Parse digits with an optional sign and fraction as ``kind``, rounding half away from zero."""
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(kind))


def padded_number(text: Column, kind: DecimalType, ignoring: str = "") -> Column:
    """Parse a decimal, allowing surrounding spaces and removing any characters in ``ignoring``."""
    if ignoring:
        text = F.translate(text, ignoring, "")
    return F.when(text.rlike(_PADDED_NUMBER_PATTERN), text.try_cast(kind))


def numeric_date(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a date like ``2024-03-09`` or ``2024-3-9``, or fall back to the given Spark formats."""
    year_month_day = F.when(text.rlike(_YEAR_MONTH_DAY_PATTERN), text.try_cast("date"))
    return F.coalesce(
        year_month_day, *(F.try_to_date(text, pattern) for pattern in other_formats)
    )


def written_date(text: Column) -> Column:
    """Parse a date like ``05 May 2019``. The month name is case-insensitive."""
    return F.when(
        text.rlike(_DAY_MONTH_YEAR_PATTERN), F.try_to_date(text, "d MMM yyyy")
    )


def score_out_of_100(rating: Column) -> Column:
    """Normalize a rating such as ``7.9/10``, ``85/100``, ``87%`` or ``75`` to a 0-100 scale."""
    is_out_of_ten = rating.endswith("/10")
    suffix = (
        F.when(is_out_of_ten, "/10")
        .when(rating.endswith("/100"), "/100")
        .otherwise("%")
    )
    score = padded_number(F.replace(rating, suffix), schemas.SCORE)
    return (score * F.when(is_out_of_ten, 10).otherwise(1)).try_cast(schemas.SCORE)
