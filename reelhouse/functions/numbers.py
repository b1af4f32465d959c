"""Exact rounding and averaging.

Reports round half away from zero on exact decimal values. Doubles are converted with their
shortest decimal spelling (Spark casts a double to decimal through its string form), so a rating
of 8.1 is the decimal 8.1 and the mean of such values is exact before it is rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are summed as decimal(27,3) and counts held as decimal(19,0), wide enough for any bigint.
# Their quotient keeps 14 decimal places and is rounded once.
_VALUE_TYPE = "decimal(17,3)"
_SUM_TYPE = "decimal(27,3)"
_COUNT_TYPE = "decimal(19,0)"


def as_decimal(col: Column, scale: int = 6) -> Column:
    return col.cast(f"decimal({24 + scale},{scale})")


def exact_mean(col: Column, places: int) -> Column:
    """Mean of the non-null values, computed in decimal and rounded once, as a double.

    Values are taken to 3 decimal places, which covers ratings, scores and runtimes.

    Spark's ``avg`` of a decimal rounds to the result scale first, which can move a value across
    a rounding boundary; summing in decimal and dividing by the count does not.
    """
    total = F.sum(col.cast(_VALUE_TYPE)).cast(_SUM_TYPE)
    n = F.count(col).cast(_COUNT_TYPE)
    return F.round(F.try_divide(total, n), places).cast("double")


def mean_parts(col: Column) -> tuple[Column, Column]:
    """Partial sum and count of the non-null values, to be combined by :func:`mean_of_parts`."""
    return F.sum(col.cast(_VALUE_TYPE)).cast(_SUM_TYPE), F.count(col)


def mean_of_parts(total: Column, n: Column, places: int) -> Column:
    """The :func:`exact_mean` of values whose partial sums and counts are ``total`` and ``n``."""
    return F.round(F.try_divide(total.cast(_SUM_TYPE), n.cast(_COUNT_TYPE)), places).cast("double")


def exact_pct(part: Column, whole: Column, places: int = 1) -> Column:
    """100 * part / whole, rounded half away from zero; null when whole is 0 or null."""
    num = (part.cast("decimal(20,0)") * F.lit(100)).cast("decimal(22,0)")
    return F.round(F.try_divide(num, whole.cast("decimal(19,0)")), places).cast("double")


def rint_places(col: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals the way NumPy does (scale, rint, unscale)."""
    factor = float(10**places)
    return F.rint(col * F.lit(factor)) / F.lit(factor)


def storage_decimal(col: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places and store as decimal(precision, scale).

    Values that do not fit become null instead of failing the job.
    """
    return F.round(as_decimal(col), scale).try_cast(f"decimal({precision},{scale})")


def storage_int(col: Column) -> Column:
    """Round half away from zero to a whole number and store as int (null if out of range)."""
    return F.round(as_decimal(col), 0).try_cast("int")
